-- uses: textrank_keywords, vocabulary_idf
SELECT article_id, keyword, channel_id, textrank * idf AS weight
FROM textrank_keywords JOIN vocabulary_idf USING (keyword)
