-- uses: usable_embeddings
WITH pairs AS (
    SELECT one.vec_id, other.vec_id AS similar_id, label, list_distance(one.embedding, other.embedding) AS gap
    FROM usable_embeddings AS one JOIN usable_embeddings AS other USING (label)
    WHERE one.vec_id <> other.vec_id
)
SELECT vec_id, similar_id, label,
       (row_number() OVER (PARTITION BY vec_id ORDER BY round(gap, 4), similar_id))::INT AS rank,
       round(gap, 4) AS distance
FROM pairs
WHERE gap < 2
QUALIFY rank <= 10
