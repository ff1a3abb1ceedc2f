SELECT vec_id, label, embedding::DOUBLE[] AS embedding
FROM embeddings
WHERE label IS NOT NULL AND len(embedding) = 64 AND len([value FOR value IN embedding IF isfinite(value)]) = 64
