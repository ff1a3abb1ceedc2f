-- uses: user_article_behaviour, full_article_profile_build
SELECT user_id, profile.channel_id, unnest(topics) AS topic, article_id, action_time,
       (3 * shared::INT + 2 * collected::INT + 5 * clicked::INT + CASE WHEN read_time > 1000 THEN 2 ELSE 1 END)
       / (ln(greatest(date_sub('day', action_time, TIMESTAMP '2024-02-01 00:00:00'), 0) + 1) + 1) AS weight
FROM user_article_behaviour JOIN full_article_profile_build AS profile USING (article_id)
WHERE profile.channel_id IS NOT NULL
