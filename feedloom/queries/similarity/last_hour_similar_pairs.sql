-- All pairs that the hourly similarity job looks for.
-- uses: pairs_by_saved_vocabulary
SELECT article_id, similar_id, channel_id, distance
FROM pairs_by_saved_vocabulary
WHERE saved_at = TIMESTAMP '2024-01-31 23:00:00' AND hour_start = saved_at
