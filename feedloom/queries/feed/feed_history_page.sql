-- uses: feed_mode, typed_versions
SELECT request_id, max(version_ts) AS page_stamp, coalesce(arg_max(article_ids, version_ts), []) AS article_ids,
       coalesce(list(version_ts ORDER BY version_ts DESC)[2], 0) AS next_stamp
FROM feed_mode AS request
JOIN (SELECT request_id, time_stamp FROM serve_requests) USING (request_id)
LEFT JOIN typed_versions AS page
       ON page.user_id = request.user_id AND page.channel_id = request.channel_id
      AND list_kind = 'history_recommend' AND version_ts <= time_stamp
WHERE mode = 'history'
GROUP BY ALL
