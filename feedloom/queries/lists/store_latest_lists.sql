-- uses: typed_versions
SELECT user_id, channel_id, list_kind, version_ts, article_ids, well_formed, count(*) OVER one_list AS versions
FROM typed_versions
WINDOW one_list AS (PARTITION BY user_id, channel_id, list_kind)
QUALIFY version_ts = max(version_ts) OVER one_list
