-- uses: recall_minus_history, ctr_candidate_features, fixed_model
WITH scored AS (
    SELECT user_id, channel_id, article_id, intercept + list_dot_product(features, weights) AS z
    FROM ctr_candidate_features, fixed_model
)
SELECT user_id, channel_id, article_id,
       (row_number() OVER (PARTITION BY user_id, channel_id ORDER BY round(z, 8) DESC, article_id))::INT AS rank,
       1 / (1 + exp(-z)) AS probability
FROM recall_minus_history LEFT JOIN scored USING (user_id, channel_id, article_id)
QUALIFY z IS NULL OR rank <= 100
