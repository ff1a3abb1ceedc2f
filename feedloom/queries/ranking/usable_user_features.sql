SELECT user_id, channel_id, features AS of_user
FROM ctr_feature_user
WHERE len(features) = 10 AND len([value FOR value IN features IF isfinite(value)]) = 10
