-- uses: article_data_merge, word_positions
SELECT article_id, channel_id, coalesce(words, []) AS words
FROM article_data_merge
LEFT JOIN (SELECT article_id, list(word ORDER BY place) AS words FROM word_positions GROUP BY ALL) USING (article_id)
