-- uses: topic_contributions
SELECT user_id, channel_id, topic, article_id, weight
FROM topic_contributions
QUALIFY row_number() OVER (PARTITION BY user_id, channel_id, topic ORDER BY action_time DESC, article_id DESC) = 1
