-- uses: new_articles_stream
SELECT *, (row_number() OVER (PARTITION BY channel_id ORDER BY announced_at DESC, article_id::VARCHAR DESC))::INT AS rank
FROM new_articles_stream
