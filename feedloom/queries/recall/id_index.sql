-- uses: user_article_behaviour
WITH counted AS (
    SELECT 'user' AS id_kind, user_id AS original_id, count(*) AS pairs FROM user_article_behaviour GROUP BY user_id
    UNION ALL
    SELECT 'article', article_id, count(*) FROM user_article_behaviour GROUP BY article_id
)
SELECT *, (row_number() OVER (PARTITION BY id_kind ORDER BY pairs DESC, original_id::VARCHAR) - 1)::INT AS dense_index
FROM counted
