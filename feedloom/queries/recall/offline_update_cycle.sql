-- For a log that ends on the day of the run.
-- uses: article_data_merge, profiles_by_saved_vocabulary, vectors_after_last_hour, user_article_behaviour
WITH profiles AS (
    SELECT article_id, channel_id, topics FROM profiles_by_saved_vocabulary
    WHERE saved_at = TIMESTAMP '2024-01-31 23:00:00' AND review_time < TIMESTAMP '2024-02-01 00:00:00'
), labels AS (
    SELECT DISTINCT user_id, profiles.channel_id, unnest(topics)
    FROM user_article_behaviour JOIN profiles USING (article_id)
    WHERE profiles.channel_id IS NOT NULL
)
SELECT 'article_data' AS table_name, count(*) AS row_count
FROM article_data_merge JOIN news_article_basic USING (article_id)
WHERE review_time < TIMESTAMP '2024-02-01 00:00:00'
UNION ALL SELECT 'article_profile', count(*) FROM profiles
UNION ALL SELECT 'article_vector', count(*) FROM vectors_after_last_hour
UNION ALL SELECT 'user_article_basic', count(*) FROM user_article_behaviour
UNION ALL SELECT 'user_labels', count(*) FROM labels
