-- uses: user_article_behaviour, usable_user_features, usable_article_features
SELECT user_id, article_id, clicked::INT AS label, action_time >= TIMESTAMP '2024-01-30 00:00:00' AS held_out,
       coalesce(before_user || of_user || after_user, repeat([0::DOUBLE], 101) || of_user || repeat([0::DOUBLE], 10))
           AS features
FROM user_article_behaviour
JOIN usable_user_features USING (user_id, channel_id)
LEFT JOIN usable_article_features USING (article_id)
