-- uses: full_article_profile_build, usable_word_vectors
WITH weighted AS (
    SELECT article_id, channel_id, weight * unnest(word_vector) AS value, generate_subscripts(word_vector, 1) AS place
    FROM (SELECT article_id, channel_id, unnest(keywords) AS keyword, unnest(weights) AS weight
          FROM full_article_profile_build)
    JOIN usable_word_vectors USING (channel_id, keyword)
)
SELECT article_id, channel_id, keywords_used, list(mean ORDER BY place) AS article_vector
FROM (SELECT article_id, channel_id, place, count(*)::INT AS keywords_used, avg(value) AS mean FROM weighted GROUP BY ALL)
GROUP BY ALL
