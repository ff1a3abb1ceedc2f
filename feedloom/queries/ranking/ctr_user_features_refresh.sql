-- uses: label_weights_latest
WITH fresh AS (
    SELECT user_id, channel_id, list_resize(list(weight ORDER BY weight DESC), 10, 0) AS features
    FROM label_weights_latest
    GROUP BY ALL
)
SELECT user_id, channel_id, coalesce(fresh.features, stale.features) AS features, fresh.features IS NOT NULL AS refreshed
FROM fresh FULL JOIN ctr_feature_user AS stale USING (user_id, channel_id)
