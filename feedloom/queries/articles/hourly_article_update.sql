-- uses: profiles_by_saved_vocabulary
SELECT article_id, channel_id, keywords, weights, topics
FROM profiles_by_saved_vocabulary
WHERE saved_at = TIMESTAMP '2024-01-31 23:00:00' AND date_trunc('hour', review_time) = saved_at
