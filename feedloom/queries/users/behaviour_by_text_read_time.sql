-- uses: user_article_behaviour, event_rows
SELECT * EXCLUDE (read_time, last_as_text), last_as_text AS read_time
FROM user_article_behaviour
JOIN (SELECT user_id, article_id, max(read_text) AS last_as_text FROM event_rows WHERE in_log GROUP BY ALL)
USING (user_id, article_id)
