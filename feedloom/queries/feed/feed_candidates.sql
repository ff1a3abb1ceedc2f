-- uses: feed_mode, listed_articles, new_by_recency, hot_top50
WITH feeds AS (
    SELECT DISTINCT user_id, channel_id FROM feed_mode WHERE mode = 'refresh'
), proposed AS (
    SELECT user_id, channel_id, article_id, 99 + list_position(['als', 'content', 'online'], list_kind) AS source
    FROM feeds JOIN listed_articles USING (user_id, channel_id)
    WHERE list_kind IN ('als', 'content', 'online')
    UNION
    SELECT user_id, channel_id, article_id, 103 FROM feeds JOIN new_by_recency USING (channel_id)
    UNION
    SELECT user_id, channel_id, article_id, 104 FROM feeds JOIN hot_top50 USING (channel_id)
)
SELECT user_id, channel_id, article_id, list(source::INT ORDER BY source) AS sources
FROM proposed
WHERE NOT EXISTS (SELECT 1 FROM listed_articles AS served
                  WHERE served.list_kind = 'history_recommend' AND served.user_id = proposed.user_id
                    AND served.article_id = proposed.article_id AND served.channel_id IN (0, proposed.channel_id))
GROUP BY ALL
