-- uses: behaviour_rows
SELECT coalesce(nullif(algorithm_combine, ''), 'unknown') AS algo, channel_id, count(*) AS row_count,
       count(DISTINCT user_id) AS users, count(DISTINCT article_id) AS articles
FROM behaviour_rows
WHERE channel_id IS NOT NULL
GROUP BY ALL
