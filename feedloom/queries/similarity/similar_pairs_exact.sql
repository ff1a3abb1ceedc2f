-- uses: article_vectors
SELECT one.article_id, other.article_id AS similar_id, channel_id,
       round(list_distance(one.article_vector, other.article_vector), 4) AS distance
FROM article_vectors AS one JOIN article_vectors AS other USING (channel_id)
WHERE one.article_id <> other.article_id AND list_distance(one.article_vector, other.article_vector) < 2
