-- uses: user_article_behaviour, ranked_neighbours, listed_articles
SELECT user_id, channel_id, list(similar_id ORDER BY similar_id) AS article_ids
FROM (SELECT user_id, channel_id, similar_id
      FROM user_article_behaviour JOIN ranked_neighbours USING (article_id)
      WHERE clicked AND channel_id IS NOT NULL AND place <= 10
      EXCEPT
      SELECT user_id, channel_id, article_id FROM listed_articles WHERE list_kind = 'history_recall')
GROUP BY ALL
