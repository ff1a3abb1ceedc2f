WITH announced AS (
    SELECT try_cast(split_part(payload, ',', 1) AS BIGINT) AS channel_id,
           try_cast(split_part(payload, ',', 2) AS BIGINT) AS article_id, arrived_at
    FROM topic_messages
    WHERE topic = 'new-article' AND regexp_full_match(payload, '[0-9]+,[0-9]+')
)
SELECT channel_id, article_id, max(arrived_at) AS announced_at
FROM announced
WHERE channel_id IS NOT NULL AND article_id IS NOT NULL
GROUP BY ALL
