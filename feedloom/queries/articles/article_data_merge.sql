SELECT article_id, channel_id, channel_name, title, content,
       concat_ws(',', channel_name, title, content) AS sentence
FROM news_article_basic
JOIN news_article_content USING (article_id)
LEFT JOIN news_channel USING (channel_id)
WHERE status = 2
