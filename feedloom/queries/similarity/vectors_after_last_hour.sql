-- The article vectors that are stored once the hour before midnight has been added.
-- uses: vectors_by_saved_vocabulary
SELECT article_id, channel_id, article_vector
FROM vectors_by_saved_vocabulary
WHERE saved_at = TIMESTAMP '2024-01-31 23:00:00' AND hour_start <= saved_at
