-- uses: recall_minus_history, usable_user_features, usable_article_features
SELECT user_id, channel_id, article_id, before_user IS NOT NULL AS article_known,
       coalesce(before_user || of_user || after_user, repeat([0::DOUBLE], 101) || of_user || repeat([0::DOUBLE], 10))
           AS features
FROM recall_minus_history
JOIN usable_user_features USING (user_id, channel_id)
LEFT JOIN usable_article_features USING (article_id)
