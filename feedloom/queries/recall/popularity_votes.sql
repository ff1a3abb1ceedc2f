-- uses: typed_events
SELECT in_log, action_time, channel_id, article_ids[1] AS article_id
FROM typed_events
WHERE action NOT IN ('exposure', 'read') AND channel_id IS NOT NULL AND article_ids IS NOT NULL
