-- The rows of the log and the click messages, with null for every text that is not valid.
-- uses: click_log_collect_stream
WITH texts AS (
    SELECT NULL AS message_id, dt, action_time, read_time, channel_id, param.* FROM user_action
    UNION ALL BY NAME
    SELECT * EXCLUDE (parsed) FROM click_log_collect_stream
), numbers AS (
    SELECT *, [try_cast(digits AS BIGINT) FOR digits IN regexp_extract_all(article_id, '[0-9]+')] AS ids FROM texts
)
SELECT message_id, message_id IS NULL AS in_log, dt, channel_id, action, algorithm_combine, read_time AS read_text,
       CASE WHEN regexp_full_match(user_id, '[0-9]+') THEN try_cast(user_id AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(read_time, '[0-9]+') THEN try_cast(read_time AS BIGINT) END AS read_time,
       CASE WHEN strftime(try_cast(action_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = action_time AND action_time >= '0001'
            THEN try_cast(action_time AS TIMESTAMP) END AS action_time,
       CASE WHEN list_count(ids) < len(ids) THEN NULL
            WHEN action = 'exposure'
            THEN CASE WHEN regexp_full_match(article_id, '\[ *([0-9]+ *(, *[0-9]+ *)*)?\]') THEN ids END
            WHEN regexp_full_match(article_id, '[0-9]+') THEN ids END AS article_ids
FROM numbers
