-- uses: typed_events
SELECT dt,
       CASE WHEN user_id IS NULL THEN 'bad_user' WHEN action_time IS NULL THEN 'bad_time'
            WHEN article_ids IS NULL THEN 'bad_article' ELSE 'ok' END AS verdict,
       count(*) AS log_rows,
       count(*) FILTER (action_time::DATE < dt) AS late_rows,
       count(*) FILTER (action_time::DATE > dt) AS early_rows
FROM typed_events
WHERE in_log
GROUP BY ALL
