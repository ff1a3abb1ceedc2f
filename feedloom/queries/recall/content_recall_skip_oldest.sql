-- uses: user_article_behaviour, ranked_neighbours, typed_versions
SELECT user_id, channel_id, similar_id AS article_id
FROM user_article_behaviour JOIN ranked_neighbours USING (article_id)
WHERE clicked AND channel_id IS NOT NULL AND place <= 10
EXCEPT
SELECT user_id, channel_id, unnest(article_ids)
FROM (SELECT * FROM typed_versions
      WHERE list_kind = 'history_recall'
      QUALIFY version_ts > min(version_ts) OVER (PARTITION BY user_id, channel_id))
