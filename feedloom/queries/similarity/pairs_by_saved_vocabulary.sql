-- The close pairs from each article reviewed since `saved_at` to those of its own and of earlier hours.
-- uses: vectors_by_saved_vocabulary
SELECT saved_at, one.article_id, other.article_id AS similar_id, one.hour_start, channel_id,
       round(list_distance(one.article_vector, other.article_vector), 4) AS distance
FROM vectors_by_saved_vocabulary AS one JOIN vectors_by_saved_vocabulary AS other USING (saved_at, channel_id)
WHERE one.hour_start >= saved_at AND other.hour_start <= one.hour_start AND one.article_id <> other.article_id
  AND list_distance(one.article_vector, other.article_vector) < 2
