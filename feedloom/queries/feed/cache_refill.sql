-- uses: feed_mode, store_latest_lists
WITH queues AS (
    SELECT user_id, channel_id,
           coalesce(any_value(article_ids) FILTER (list_kind = 'cache'), []) AS cached,
           coalesce(any_value(article_ids) FILTER (list_kind = 'wait_recommend'), []) AS waiting
    FROM store_latest_lists
    GROUP BY ALL
), refilled AS (
    SELECT user_id, channel_id, 'cache' AS source, cached, waiting FROM queues WHERE len(cached) > 0
    UNION ALL
    SELECT user_id, channel_id, 'wait', waiting[:100], waiting[101:] FROM queues WHERE len(cached) = 0 AND len(waiting) > 0
)
SELECT request_id, source, cached[:article_num] AS served, cached[article_num::BIGINT + 1:] AS cache_left,
       waiting AS waiting_left
FROM feed_mode
JOIN (SELECT request_id, article_num FROM serve_requests) USING (request_id)
JOIN refilled USING (user_id, channel_id)
WHERE mode = 'refresh'
