-- The profile that each article gets from a vocabulary fitted on the articles reviewed before `saved_at`.
-- uses: article_data_merge, term_counts, textrank_keywords
WITH fitted_on AS (
    SELECT saved_at, article_id, count(*) OVER (PARTITION BY saved_at) AS articles
    FROM article_data_merge
    JOIN news_article_basic USING (article_id)
    JOIN (VALUES (TIMESTAMP '2024-01-31 00:00:00'), (TIMESTAMP '2024-01-31 23:00:00')) AS times (saved_at)
      ON review_time < saved_at
), vocabulary AS (
    SELECT saved_at, keyword, ln((articles + 1) / (count(*) + 1)) AS idf,
           row_number() OVER (PARTITION BY saved_at ORDER BY sum(term_count) DESC, keyword) AS place
    FROM term_counts JOIN fitted_on USING (article_id)
    GROUP BY saved_at, articles, keyword
), frequent AS (
    SELECT saved_at, article_id, keyword, true AS is_topic
    FROM term_counts JOIN vocabulary USING (keyword)
    QUALIFY row_number() OVER (PARTITION BY saved_at, article_id ORDER BY round(term_count * idf, 9) DESC, place) <= 20
)
SELECT saved_at, review_time, article_id, textrank_keywords.channel_id,
       list(keyword ORDER BY keyword) AS keywords,
       list(textrank * idf ORDER BY keyword) AS weights,
       list(keyword ORDER BY keyword) FILTER (is_topic) AS topics
FROM textrank_keywords
JOIN news_article_basic USING (article_id)
JOIN vocabulary USING (keyword)
LEFT JOIN frequent USING (saved_at, article_id, keyword)
GROUP BY ALL
HAVING bool_or(is_topic)
