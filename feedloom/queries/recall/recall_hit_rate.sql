-- uses: listed_articles, behaviour_rows
WITH recalled AS (
    SELECT list_kind, channel_id, user_id, article_id, min(version_ts) AS recalled_at
    FROM listed_articles
    WHERE list_kind IN ('als', 'content', 'online')
    GROUP BY ALL
), marked AS (
    SELECT *, EXISTS (SELECT 1 FROM behaviour_rows AS event
                      WHERE clicked AND event.user_id = recalled.user_id AND event.article_id = recalled.article_id
                        AND epoch_ms(action_time) > recalled_at) AS hit
    FROM recalled
)
SELECT list_kind, channel_id, count(*) AS recalled, count(DISTINCT article_id) AS articles,
       count(*) FILTER (hit) AS hits, avg(hit::INT) AS hit_rate
FROM marked
GROUP BY ALL
