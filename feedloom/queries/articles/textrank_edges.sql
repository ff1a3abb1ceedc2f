-- uses: word_positions
WITH reached AS (
    SELECT article_id, word AS from_word, place + unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS place FROM word_positions
)
SELECT article_id, from_word, word AS to_word, count(*) AS weight
FROM reached JOIN word_positions USING (article_id, place)
GROUP BY ALL
