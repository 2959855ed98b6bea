WITH graded AS (
    SELECT *, battery_level < 15 AND battery_level <> 0 AS low_battery
    FROM enrich_vitals
    JOIN reading_status USING (patient_id, reading_time)
)
SELECT patient_id, reading_time,
       CASE WHEN fall_detected THEN 'FALL_DETECTED'
            WHEN rule_status = 'EMERGENCY' THEN 'EMERGENCY_HEALTH_ALERT'
            WHEN rule_status = 'CRITICAL' THEN 'HIGH_RISK_ALERT'
            WHEN rule_status = 'WARNING' THEN 'WARNING_HEALTH_ALERT'
            WHEN low_battery THEN 'LOW_SENSOR_BATTERY'
            ELSE 'NO_ALERT' END AS alert_type,
       CASE alert_type
            WHEN 'FALL_DETECTED' THEN if(risk_score >= 70, 'CRITICAL', 'HIGH')
            WHEN 'EMERGENCY_HEALTH_ALERT' THEN 'CRITICAL'
            WHEN 'HIGH_RISK_ALERT' THEN 'HIGH'
            WHEN 'WARNING_HEALTH_ALERT' THEN 'MEDIUM'
            WHEN 'LOW_SENSOR_BATTERY' THEN 'LOW'
            ELSE 'NONE' END AS alert_severity,
       low_battery
FROM graded
