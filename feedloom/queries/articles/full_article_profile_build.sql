-- uses: keyword_weights, tfidf_keywords
SELECT article_id, keyword_weights.channel_id,
       list(keyword ORDER BY keyword) AS keywords,
       list(weight ORDER BY keyword) AS weights,
       list(keyword ORDER BY keyword) FILTER (tfidf IS NOT NULL) AS topics
FROM keyword_weights LEFT JOIN tfidf_keywords USING (article_id, keyword)
GROUP BY ALL
HAVING count(tfidf) > 0
