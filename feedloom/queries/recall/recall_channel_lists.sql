-- uses: listed_articles
SELECT user_id, article.channel_id, list(DISTINCT article_id ORDER BY article_id) AS article_ids
FROM listed_articles JOIN news_article_basic AS article USING (article_id)
WHERE list_kind = 'als' AND article.channel_id IS NOT NULL
GROUP BY ALL
