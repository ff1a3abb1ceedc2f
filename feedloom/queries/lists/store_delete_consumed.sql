-- uses: feed_mode
SELECT user_id, channel_id, list_kind, count(*) AS versions, max(version_ts) AS newest_ts
FROM list_store
WHERE list_kind NOT IN ('als', 'content', 'online')
   OR NOT EXISTS (SELECT 1 FROM feed_mode AS request
                  WHERE mode = 'refresh' AND request.user_id = list_store.user_id
                    AND request.channel_id = list_store.channel_id)
GROUP BY ALL
