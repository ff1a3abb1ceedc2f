-- uses: behaviour_rows
WITH moments AS (
    SELECT user_id, action_time, count(*) AS actions, count(*) FILTER (clicked) AS clicks,
           epoch(action_time) - epoch(lag(action_time) OVER (PARTITION BY user_id ORDER BY action_time)) AS idle
    FROM behaviour_rows
    GROUP BY user_id, action_time
), numbered AS (
    SELECT *, count(*) FILTER (idle > 1800) OVER (PARTITION BY user_id ORDER BY action_time) AS pauses FROM moments
)
SELECT user_id, min(action_time) AS started_at, max(action_time) AS ended_at,
       sum(actions)::BIGINT AS actions, sum(clicks)::BIGINT AS clicks
FROM numbered
GROUP BY user_id, pauses
