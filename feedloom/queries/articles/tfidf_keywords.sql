-- uses: term_counts, vocabulary_idf
SELECT article_id, keyword, channel_id,
       (row_number() OVER (PARTITION BY article_id ORDER BY round(term_count * idf, 9) DESC, word_index))::INT AS rank,
       round(term_count * idf, 4) AS tfidf
FROM term_counts JOIN vocabulary_idf USING (keyword)
QUALIFY rank <= 20
