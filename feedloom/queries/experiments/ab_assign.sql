SELECT user_id, md5(user_id::VARCHAR)[1] AS bucket, CASE WHEN bucket < 'e' THEN 'Algo-1' ELSE 'Algo-2' END AS algo
FROM user_profile
