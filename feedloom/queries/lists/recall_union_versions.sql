-- uses: typed_versions
SELECT user_id, channel_id, list_kind, list_sort(list_distinct(flatten(list(article_ids)))) AS article_ids
FROM typed_versions
WHERE list_kind IN ('als', 'content', 'online')
GROUP BY ALL
