-- uses: hot_articles_stream
SELECT *, (row_number() OVER (PARTITION BY channel_id ORDER BY score DESC, article_id::VARCHAR DESC))::INT AS rank
FROM hot_articles_stream
QUALIFY rank <= 50
