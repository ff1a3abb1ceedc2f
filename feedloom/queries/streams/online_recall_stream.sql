-- uses: typed_events, ranked_neighbours, listed_articles
SELECT user_id, channel_id, similar_id AS article_id
FROM typed_events JOIN ranked_neighbours AS near ON near.article_id = article_ids[1]
WHERE NOT in_log AND action IN ('click', 'collect', 'share') AND user_id IS NOT NULL AND channel_id IS NOT NULL
  AND place <= 20
EXCEPT
SELECT user_id, channel_id, article_id FROM listed_articles WHERE list_kind = 'history_recall'
