SELECT article_id, similar_id, row_number() OVER (PARTITION BY article_id ORDER BY distance, similar_id) AS place
FROM article_similar
