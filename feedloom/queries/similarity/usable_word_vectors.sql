SELECT channel_id, word AS keyword, word_vector
FROM word_vectors
WHERE len(word_vector) = 100 AND len([value FOR value IN word_vector IF isfinite(value)]) = 100
