-- uses: article_data_merge, term_counts, vocabulary_idf
WITH vectors AS (
    SELECT article_id,
           list(word_index ORDER BY word_index) AS word_indices,
           list(term_count::INT ORDER BY word_index) AS counts,
           list(term_count * idf ORDER BY word_index) AS tfidf
    FROM term_counts JOIN vocabulary_idf USING (keyword)
    GROUP BY ALL
)
SELECT article_id, coalesce(word_indices, []) AS word_indices, coalesce(counts, []) AS term_counts,
       coalesce(tfidf, []) AS tfidf
FROM article_data_merge LEFT JOIN vectors USING (article_id)
