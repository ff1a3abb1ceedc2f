-- uses: word_positions
SELECT article_id, channel_id, word AS keyword, count(*) AS term_count FROM word_positions GROUP BY ALL
