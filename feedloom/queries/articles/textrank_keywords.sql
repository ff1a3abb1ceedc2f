-- uses: article_data_merge, textrank_edges
WITH RECURSIVE shares AS MATERIALIZED (
    SELECT article_id, from_word, to_word, weight / sum(weight) OVER (PARTITION BY article_id, from_word) AS share
    FROM textrank_edges
), scores AS (
    SELECT 0 AS step, article_id, keyword, 1 / count(*) OVER (PARTITION BY article_id) AS score
    FROM (SELECT DISTINCT article_id, from_word AS keyword FROM textrank_edges)
    UNION ALL
    SELECT step + 1, scores.article_id, to_word, 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN shares ON shares.article_id = scores.article_id AND from_word = keyword
    WHERE step < 10
    GROUP BY ALL
), scaled AS (
    SELECT article_id, keyword,
           (score - min(score) OVER article / 10) / (max(score) OVER article - min(score) OVER article / 10) AS textrank
    FROM scores
    WHERE step = 10
    WINDOW article AS (PARTITION BY article_id)
)
SELECT article_id, keyword, channel_id,
       (row_number() OVER (PARTITION BY article_id ORDER BY round(textrank, 6) DESC, keyword))::INT AS rank,
       textrank
FROM scaled JOIN article_data_merge USING (article_id)
QUALIFY rank <= 20
