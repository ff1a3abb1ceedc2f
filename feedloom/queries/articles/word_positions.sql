-- Every use of a word, with its position among all runs of letters of its article.
-- uses: article_data_merge
WITH split AS (
    SELECT article_id, channel_id,
           regexp_extract_all(regexp_replace(sentence, '<[^>\n]*>', '', 'g'), '\p{L}+') AS runs
    FROM article_data_merge
), numbered AS (
    SELECT article_id, channel_id, unnest(runs) AS word, generate_subscripts(runs, 1) AS place FROM split
)
SELECT * FROM numbered
WHERE length(word) > 1
  AND NOT regexp_full_match(word, '[A-Za-z]{2}')
  AND lower(word) NOT IN ('the', 'and', 'for', 'with', 'that', 'this', '我们', '可以')
