-- uses: feed_mode, feed_candidates, usable_user_features, usable_article_features, fixed_model
WITH scored AS (
    SELECT user_id, channel_id, article_id, intercept + list_dot_product(weights, coalesce(
        before_user || of_user || after_user, repeat([0::DOUBLE], 101) || of_user || repeat([0::DOUBLE], 10))) AS z
    FROM fixed_model, feed_candidates
    LEFT JOIN usable_user_features USING (user_id, channel_id)
    LEFT JOIN usable_article_features USING (article_id)
), ordered AS (
    SELECT user_id, channel_id, list(article_id ORDER BY round(z, 8) DESC, article_id) AS whole,
           CASE WHEN count(z) > 0 THEN whole[:100] ELSE whole END AS ranked
    FROM scored
    GROUP BY user_id, channel_id
)
SELECT request_id, coalesce(ranked[:article_num], []) AS served, coalesce(ranked[article_num::BIGINT + 1:], []) AS waiting
FROM feed_mode
JOIN (SELECT request_id, article_num FROM serve_requests) USING (request_id)
LEFT JOIN ordered USING (user_id, channel_id)
WHERE mode = 'refresh'
