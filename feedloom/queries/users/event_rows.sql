-- One row per valid event, of the log or of the click topic, and article.
-- uses: typed_events
SELECT in_log, dt, user_id, unnest(article_ids) AS article_id, action_time, channel_id,
       coalesce(action = 'share', false) AS shared,
       coalesce(action IN ('click', 'read'), false) AS clicked,
       coalesce(action = 'collect', false) AS collected,
       true AS exposure, read_time, algorithm_combine, read_text
FROM typed_events
WHERE user_id IS NOT NULL AND action_time IS NOT NULL
