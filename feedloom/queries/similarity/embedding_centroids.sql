-- uses: usable_embeddings
WITH entries AS (
    SELECT label, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS place FROM usable_embeddings
)
SELECT label, members, list(mean ORDER BY place) AS centroid
FROM (SELECT label, place, count(*) AS members, avg(value) AS mean FROM entries GROUP BY ALL)
GROUP BY ALL
