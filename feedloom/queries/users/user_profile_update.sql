-- For a log that ends on the day of the run.
-- uses: label_weights_latest, user_basic_info
SELECT user_id, concat('partial:', channel_id, ':', topic) AS entry, weight AS entry_value FROM label_weights_latest
UNION ALL
SELECT user_id, 'basic:gender', gender FROM user_basic_info
UNION ALL
SELECT user_id, 'basic:age', age FROM user_basic_info
