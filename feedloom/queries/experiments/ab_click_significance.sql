-- uses: behaviour_rows
WITH readers AS (
    SELECT coalesce(nullif(algorithm_combine, ''), 'unknown') AS algo, user_id,
           count(DISTINCT article_id) AS seen, count(DISTINCT article_id) FILTER (clicked) AS opened
    FROM behaviour_rows
    GROUP BY ALL
), rated AS (
    SELECT *, sum(opened) OVER (PARTITION BY algo) / sum(seen) OVER (PARTITION BY algo) AS click_rate FROM readers
), arms AS (
    SELECT algo, count(*) AS users, sum(seen)::BIGINT AS shown, sum(opened)::BIGINT AS clicked, click_rate,
           sqrt(sum(pow(opened - click_rate * seen, 2)) * users / nullif(users - 1, 0)) / shown AS standard_error
    FROM rated
    GROUP BY algo, click_rate
)
SELECT arm.*, arm.click_rate - control.click_rate AS difference,
       difference / nullif(sqrt(pow(arm.standard_error, 2) + pow(control.standard_error, 2)), 0) AS z_score
FROM arms AS arm
LEFT JOIN arms AS control ON control.algo = 'Algo-1' AND arm.algo != control.algo
