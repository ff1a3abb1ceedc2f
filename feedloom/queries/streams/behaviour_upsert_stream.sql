-- uses: event_rows
SELECT user_id, article_id, max(action_time) AS action_time, max(channel_id) AS channel_id,
       bool_or(shared) AS shared, bool_or(clicked) AS clicked, bool_or(collected) AS collected,
       bool_or(exposure) AS exposure, max(read_time) AS read_time
FROM event_rows
GROUP BY ALL
