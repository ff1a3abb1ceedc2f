-- uses: article_data_merge, profiles_by_saved_vocabulary
SELECT hour_start,
       (SELECT count(*) FROM article_data_merge JOIN news_article_basic USING (article_id)
        WHERE date_trunc('hour', review_time) = hour_start) AS articles,
       (SELECT count(*) FROM profiles_by_saved_vocabulary
        WHERE saved_at = TIMESTAMP '2024-01-31 00:00:00' AND date_trunc('hour', review_time) = hour_start) AS profiles
FROM range(TIMESTAMP '2024-01-31 00:00:00', TIMESTAMP '2024-02-02 00:00:00', INTERVAL 1 HOUR) AS hours (hour_start)
