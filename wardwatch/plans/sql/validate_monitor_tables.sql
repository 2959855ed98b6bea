WITH counted (table_name, column_name, row_count, filled_count) AS (
    SELECT 'sensor_readings', 'predicted_status', count(*), count(predicted_status) FROM scored_readings
    UNION ALL
    SELECT 'sensor_readings', 'risk_score', count(*), count(risk_score) FROM scored_readings
    UNION ALL
    SELECT 'sensor_readings', 'is_anomaly', count(*), count(is_anomaly) FROM scored_readings
    UNION ALL
    SELECT 'patient_latest_status', 'predicted_next_heart_rate', count(*), count(predicted_next_heart_rate)
    FROM latest_patient_status
    UNION ALL
    SELECT 'sensor_metadata', 'sensor_id', count(*), count(sensor_id) FROM sensor_registry
    UNION ALL
    SELECT 'patient_minute_metrics', 'avg_heart_rate', count(*), count(avg_heart_rate) FROM minute_metrics
    UNION ALL
    SELECT 'patient_alerts', 'alert_type', count(*), count(alert_type) FROM patient_alerts
)
SELECT *,
       CASE WHEN row_count > 0 THEN 'PASS' WHEN table_name = 'patient_alerts' THEN 'INFO' ELSE 'FAIL' END
           AS outcome
FROM counted
