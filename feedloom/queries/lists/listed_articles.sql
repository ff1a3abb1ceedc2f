-- uses: typed_versions
SELECT user_id, channel_id, list_kind, version_ts, unnest(article_ids) AS article_id FROM typed_versions
