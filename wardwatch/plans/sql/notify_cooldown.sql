WITH RECURSIVE sends AS (
    SELECT patient_id, alert_type, min(alert_time) AS sent_at FROM patient_alerts GROUP BY ALL
    UNION ALL
    SELECT a.patient_id, a.alert_type, min(a.alert_time)
    FROM sends s
    JOIN patient_alerts a USING (patient_id, alert_type)
    WHERE a.alert_time >= s.sent_at + INTERVAL 5 MINUTES
    GROUP BY ALL
)
SELECT a.patient_id, alert_time, a.alert_type, sent_at = alert_time AS sent, sent_at AS last_sent_at
FROM patient_alerts a
ASOF JOIN sends s ON s.patient_id = a.patient_id AND s.alert_type = a.alert_type AND a.alert_time >= s.sent_at
