SELECT article_id, features[1:1] || features[12:111] AS before_user, features[2:11] AS after_user
FROM ctr_feature_article
WHERE len(features) = 111 AND len([value FOR value IN features IF isfinite(value)]) = 111
