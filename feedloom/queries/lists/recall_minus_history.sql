-- uses: listed_articles
SELECT DISTINCT user_id, channel_id, article_id
FROM listed_articles AS candidate
WHERE list_kind IN ('als', 'content', 'online')
  AND NOT EXISTS (SELECT 1 FROM listed_articles AS served
                  WHERE served.list_kind = 'history_recommend' AND served.user_id = candidate.user_id
                    AND served.article_id = candidate.article_id AND served.channel_id IN (0, candidate.channel_id))
