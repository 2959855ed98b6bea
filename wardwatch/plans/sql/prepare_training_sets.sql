WITH labelled (training_set, label, target) AS (
    SELECT 'status', status, NULL::DOUBLE FROM status_training_set
    UNION ALL
    SELECT 'risk', 'all', risk_score FROM risk_training_set
    UNION ALL
    SELECT 'anomaly', anomaly_label::VARCHAR, NULL FROM anomaly_training_set
    UNION ALL
    SELECT 'forecast', 'all', next_heart_rate FROM heart_rate_lag_set
)
SELECT training_set, label, count(*) AS row_count, avg(target) AS target_mean,
       stddev_samp(target) AS target_std
FROM labelled
GROUP BY ALL
