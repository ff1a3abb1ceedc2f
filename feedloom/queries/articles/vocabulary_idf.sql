-- uses: article_data_merge, term_counts
SELECT keyword,
       (row_number() OVER (ORDER BY sum(term_count) DESC, keyword) - 1)::INT AS word_index,
       sum(term_count)::BIGINT AS occurrences,
       count(*) AS doc_freq,
       ln(((SELECT count(*) FROM article_data_merge) + 1) / (count(*) + 1)) AS idf
FROM term_counts
GROUP BY keyword
