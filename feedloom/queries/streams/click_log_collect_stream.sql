WITH messages AS (
    SELECT message_id, arrived_at::DATE AS dt,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS event
    FROM topic_messages
    WHERE topic = 'click-trace'
)
SELECT message_id, dt, event IS NOT NULL AS parsed,
       json_extract_string(event, '$.actionTime') AS action_time,
       json_extract_string(event, '$.readTime') AS read_time,
       CASE WHEN json_type(event, '$.channelId') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(event, '$.channelId') AS BIGINT) END AS channel_id,
       json_extract_string(event, '$.param.action') AS action,
       json_extract_string(event, '$.param.userId') AS user_id,
       json_extract_string(event, '$.param.articleId') AS article_id,
       json_extract_string(event, '$.param.algorithmCombine') AS algorithm_combine
FROM messages
