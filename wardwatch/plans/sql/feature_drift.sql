WITH trained AS (
    SELECT feature, avg(measured) AS training_mean, min(measured) AS training_min,
           max(measured) AS training_max
    FROM (
        UNPIVOT (SELECT * EXCLUDE (source, row_id, risk_score) FROM risk_training_set)
        ON COLUMNS(*) INTO NAME feature VALUE measured)
    GROUP BY ALL
), served AS (
    SELECT unnest(['heart_rate', 'spo2', 'temperature', 'systolic_bp', 'diastolic_bp', 'respiratory_rate',
                   'glucose_level', 'skin_temperature', 'battery_level', 'fall_detected']) AS feature,
           unnest(risk_features) AS fed
    FROM serving_features
)
SELECT trained.*, avg(fed) AS serving_mean, avg((fed < training_min)::INT) AS below_share,
       avg((fed > training_max)::INT) AS above_share
FROM trained
JOIN served USING (feature)
GROUP BY ALL
