-- uses: ctr_training_samples
SELECT user_id, article_id, label, try_cast(trunc(features[1]) AS BIGINT) AS article_channel,
       round(list_sum(features[2:101]), 6) AS vector_sum, round(list_avg(features[2:101]), 6) AS vector_mean,
       round(list_sum(features[102:111]), 6) AS user_sum, round(list_avg(features[102:111]), 6) AS user_mean,
       round(list_sum(features[112:121]), 6) AS article_sum, round(list_avg(features[112:121]), 6) AS article_mean
FROM ctr_training_samples
