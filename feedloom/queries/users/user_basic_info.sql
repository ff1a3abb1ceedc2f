SELECT user_id, gender,
       coalesce(2024 - year(birthday) - (strftime(birthday, '%m-%d') > '02-01')::INT, 0)::INT AS age
FROM user_profile
