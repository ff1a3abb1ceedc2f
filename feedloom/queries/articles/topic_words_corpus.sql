-- uses: tfidf_keywords, textrank_keywords
SELECT article_id, list(keyword ORDER BY keyword) AS topics
FROM tfidf_keywords
WHERE keyword IN (SELECT keyword FROM textrank_keywords)
GROUP BY ALL
