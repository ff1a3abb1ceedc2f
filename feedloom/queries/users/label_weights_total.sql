-- uses: topic_contributions
SELECT user_id, channel_id, topic, count(*) AS articles, sum(weight) AS weight FROM topic_contributions GROUP BY ALL
