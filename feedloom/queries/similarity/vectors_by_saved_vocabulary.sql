-- The vector that each article gets from a vocabulary that was saved at `saved_at`.
-- uses: profiles_by_saved_vocabulary, usable_word_vectors
WITH weighted AS (
    SELECT saved_at, article_id, channel_id, date_trunc('hour', review_time) AS hour_start,
           weight * unnest(word_vector) AS value, generate_subscripts(word_vector, 1) AS place
    FROM (SELECT saved_at, review_time, article_id, channel_id, unnest(keywords) AS keyword, unnest(weights) AS weight
          FROM profiles_by_saved_vocabulary)
    JOIN usable_word_vectors USING (channel_id, keyword)
)
SELECT saved_at, article_id, channel_id, hour_start, list(mean ORDER BY place) AS article_vector
FROM (SELECT * EXCLUDE (value), avg(value) AS mean FROM weighted GROUP BY ALL)
GROUP BY ALL
