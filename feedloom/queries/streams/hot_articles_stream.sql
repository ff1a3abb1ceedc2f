-- uses: popularity_votes
SELECT channel_id, article_id, count(*) AS score FROM popularity_votes WHERE NOT in_log GROUP BY ALL
