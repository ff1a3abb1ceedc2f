-- uses: full_article_profile_build, article_vectors
WITH fresh AS (
    SELECT article_id, [channel_id::DOUBLE] || list_resize(list_reverse_sort(weights), 10, 0) || article_vector AS features
    FROM article_vectors JOIN full_article_profile_build USING (article_id, channel_id)
)
SELECT article_id, coalesce(fresh.features, stale.features) AS features, fresh.features IS NOT NULL AS refreshed
FROM fresh FULL JOIN ctr_feature_article AS stale USING (article_id)
