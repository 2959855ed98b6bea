WITH inputs AS (
    SELECT *, coalesce(risk_score, 0) AS risk
    FROM unify_training_sources
    JOIN training_status_labels USING (source, row_id)
)
SELECT source, row_id,
       CASE WHEN risk <= 30 THEN 'LOW' WHEN risk <= 55 THEN 'MEDIUM' WHEN risk <= 75 THEN 'HIGH'
            ELSE 'CRITICAL' END AS risk_level,
       CASE WHEN fall_detected = 1 THEN 'FALL_DETECTED'
            WHEN status = 'EMERGENCY' OR risk >= 85 THEN 'EMERGENCY_HEALTH_ALERT'
            WHEN status = 'CRITICAL' OR risk >= 70 THEN 'HIGH_RISK_ALERT'
            WHEN status = 'WARNING' OR risk >= 45 THEN 'WARNING_HEALTH_ALERT'
            WHEN anomaly_flag = 1 THEN 'ANOMALY_DETECTED'
            WHEN battery_level < 15 AND battery_level <> 0 THEN 'LOW_SENSOR_BATTERY'
            ELSE 'NO_ALERT' END AS alert_type,
       CASE alert_type
            WHEN 'FALL_DETECTED' THEN if(risk >= 70, 'CRITICAL', 'HIGH')
            WHEN 'EMERGENCY_HEALTH_ALERT' THEN 'CRITICAL'
            WHEN 'HIGH_RISK_ALERT' THEN 'HIGH'
            WHEN 'LOW_SENSOR_BATTERY' THEN 'LOW'
            WHEN 'NO_ALERT' THEN 'NONE'
            ELSE 'MEDIUM' END AS alert_severity,
       alert_severity IN ('HIGH', 'CRITICAL') AND (risk_score IS NULL OR risk >= 70 OR fall_detected = 1)
           AS would_notify
FROM inputs
