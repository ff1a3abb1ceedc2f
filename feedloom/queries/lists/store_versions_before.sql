-- uses: typed_versions
SELECT user_id, channel_id, list_kind, version_ts,
       (row_number() OVER (PARTITION BY user_id, channel_id, list_kind ORDER BY version_ts DESC))::INT AS version_no,
       article_ids
FROM typed_versions
WHERE version_ts < 1706400000000
