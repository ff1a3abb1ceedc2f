-- uses: popularity_votes
SELECT *, (row_number() OVER (PARTITION BY channel_id ORDER BY score DESC, article_id::VARCHAR DESC))::INT AS rank
FROM (SELECT channel_id, article_id, count(*) AS score FROM popularity_votes WHERE in_log GROUP BY ALL)
QUALIFY rank <= 50
