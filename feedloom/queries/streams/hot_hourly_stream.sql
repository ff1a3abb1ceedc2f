-- uses: popularity_votes
SELECT date_trunc('hour', action_time) AS hour_start, channel_id, article_id, count(*) AS score
FROM popularity_votes
WHERE NOT in_log AND action_time IS NOT NULL
GROUP BY ALL
