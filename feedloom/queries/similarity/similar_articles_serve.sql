-- uses: ranked_neighbours
SELECT request_id, request.article_id,
       coalesce(list(similar_id ORDER BY place) FILTER (similar_id IS NOT NULL), []) AS similar_ids
FROM serve_requests AS request
LEFT JOIN ranked_neighbours AS near ON near.article_id = request.article_id AND place <= article_num
WHERE rpc = 'similar'
GROUP BY ALL
