WITH a AS (SELECT count_if(label = 0) AS negatives, count_if(label = 1) AS positives FROM training_rows)
SELECT negatives, positives,
       CASE WHEN positives = 0 THEN NULL ELSE CAST(negatives AS DOUBLE) / positives END AS pos_weight,
       CASE WHEN negatives + positives = 0 THEN NULL ELSE CAST(positives AS DOUBLE) / (negatives + positives) END AS fraud_rate
FROM a
