-- uses: behaviour_rows
SELECT action_time::DATE AS action_day, coalesce(nullif(algorithm_combine, ''), 'unknown') AS algo,
       count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, article_id)) AS shown,
       count(DISTINCT (user_id, article_id)) FILTER (clicked) AS clicked,
       count(DISTINCT (user_id, article_id)) FILTER (collected) AS collected,
       count(DISTINCT (user_id, article_id)) FILTER (shared) AS shared,
       count(DISTINCT (user_id, article_id)) FILTER (clicked) / shown AS click_rate
FROM behaviour_rows
GROUP BY action_day, algo
