-- uses: typed_versions, typed_events
WITH all_versions AS (
    SELECT user_id, channel_id, epoch_ms(action_time) AS version_ts,
           [id FOR id, place IN article_ids IF list_position(article_ids, id) = place] AS article_ids,
           true AS written, arrived_at, message_id
    FROM typed_events JOIN topic_messages USING (message_id)
    WHERE action = 'exposure' AND user_id IS NOT NULL AND channel_id IS NOT NULL
      AND action_time IS NOT NULL AND typed_events.article_ids IS NOT NULL
    UNION ALL
    SELECT user_id, channel_id, version_ts, article_ids, false, NULL, NULL
    FROM typed_versions
    WHERE list_kind = 'history_recommend'
)
SELECT user_id, channel_id, version_ts, article_ids, written
FROM all_versions
QUALIFY row_number() OVER (
    PARTITION BY user_id, channel_id, version_ts ORDER BY written DESC, arrived_at DESC, message_id DESC
) = 1
