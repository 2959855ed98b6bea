WITH flagged AS (
    SELECT *,
           alert_time > lag(alert_time) OVER (PARTITION BY patient_id ORDER BY alert_time)
                        + INTERVAL 5 MINUTES AS begins
    FROM patient_alerts
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY patient_id ORDER BY alert_time) AS episode
    FROM flagged
)
SELECT patient_id, min(alert_time) AS started_at, max(alert_time) AS ended_at, count(*) AS alert_count,
       count(*) FILTER (alert_type = 'FALL_DETECTED') AS fall_count,
       if(bool_or(alert_severity = 'CRITICAL'), 'CRITICAL', 'HIGH') AS worst_severity,
       min(spo2) AS min_spo2, max(heart_rate) AS max_heart_rate
FROM numbered
GROUP BY patient_id, episode
