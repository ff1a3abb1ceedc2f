-- The area under the ROC curve comes from the rank sum of the positives.
-- uses: ctr_training_samples, fixed_model
WITH scored AS (
    SELECT held_out, label, intercept + list_dot_product(features, weights) AS z FROM ctr_training_samples, fixed_model
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY held_out ORDER BY round(z, 8))
              + (count(*) OVER (PARTITION BY held_out, round(z, 8)) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT held_out, count(*) AS samples, sum(label)::BIGINT AS positives,
       avg(((round(z, 8) > 0) = (label = 1))::INT) AS accuracy,
       avg(greatest(z, 0) - label * z + ln(1 + exp(-abs(z)))) AS log_loss,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * (samples - positives), 0) AS auc
FROM ranked
GROUP BY held_out
