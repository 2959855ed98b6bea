SELECT source, feature, count(measured) AS value_count, count(*) - count(measured) AS null_count,
       min(measured) AS min_value, max(measured) AS max_value, avg(measured) AS mean_value,
       median(measured) AS median_value, stddev_samp(measured) AS std_value
FROM unify_training_sources
UNPIVOT INCLUDE NULLS (measured FOR feature IN (
    heart_rate, spo2, temperature, systolic_bp, diastolic_bp, respiratory_rate, glucose_level,
    skin_temperature, battery_level, risk_score))
GROUP BY ALL
