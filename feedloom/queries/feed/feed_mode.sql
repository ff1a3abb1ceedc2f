WITH valid AS (
    SELECT request_id, try_cast(user_id AS BIGINT) AS user_id, channel_id, time_stamp
    FROM serve_requests
    WHERE rpc = 'feed' AND regexp_full_match(serve_requests.user_id, '[0-9]+') AND article_num >= 1
), newest AS (
    SELECT user_id, channel_id, max(version_ts) AS version_ts
    FROM list_store
    WHERE list_kind = 'history_recommend'
    GROUP BY ALL
)
SELECT request_id, user_id, channel_id, coalesce(version_ts, 0) AS last_stamp,
       CASE WHEN last_stamp < time_stamp THEN 'refresh' ELSE 'history' END AS mode
FROM valid LEFT JOIN newest USING (user_id, channel_id)
WHERE user_id IS NOT NULL AND channel_id IS NOT NULL AND time_stamp IS NOT NULL
