-- uses: feed_mode, feed_history_page, cache_refill, feed_split
WITH answers AS (
    SELECT request_id, user_id, CASE WHEN md5(user_id::VARCHAR)[1] < 'e' THEN 'Algo-1' ELSE 'Algo-2' END AS algo,
           CASE WHEN mode = 'history' THEN 'history' ELSE coalesce(cache_refill.source, 'recall') END AS source,
           coalesce(page.article_ids, cache_refill.served, feed_split.served) AS article_ids,
           coalesce(page.next_stamp, last_stamp) AS next_stamp
    FROM feed_mode
    LEFT JOIN feed_history_page AS page USING (request_id)
    LEFT JOIN cache_refill USING (request_id)
    LEFT JOIN feed_split USING (request_id)
)
SELECT request_id, algo, source, article_ids, next_stamp,
       CASE WHEN source = 'history' THEN ''
            ELSE printf('{"action": "exposure", "userId": "%d", "articleId": "%s", "algorithmCombine": "%s"}',
                        user_id, article_ids::VARCHAR, algo) END AS exposure
FROM answers
