-- uses: feed_mode, feed_recommend
WITH slots AS (
    SELECT request_id, user_id, algo, generate_subscripts(article_ids, 1)::INT AS slot, unnest(article_ids) AS article_id
    FROM feed_recommend JOIN feed_mode USING (request_id)
)
SELECT request_id, slot, article_id,
       printf('{"action": "click", "userId": "%d", "articleId": "%d", "algorithmCombine": "%s"}',
              user_id, article_id, algo) AS click_param,
       replace(click_param, 'click', 'collect') AS collect_param,
       replace(click_param, 'click', 'share') AS share_param,
       replace(click_param, 'click', 'read') AS read_param
FROM slots
