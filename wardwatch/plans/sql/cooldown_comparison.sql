WITH RECURSIVE alerted AS (
    SELECT patient_id, alert_type, min(alert_time) AS first_time, count(*) AS alerts
    FROM patient_alerts
    GROUP BY ALL
), sends AS (
    SELECT unnest([1, 5, 15, 60]) AS cooldown_minutes, patient_id, alert_type, first_time AS sent_at
    FROM alerted
    UNION ALL
    SELECT cooldown_minutes, a.patient_id, a.alert_type, min(a.alert_time)
    FROM sends s
    JOIN patient_alerts a USING (patient_id, alert_type)
    WHERE a.alert_time >= s.sent_at + to_minutes(cooldown_minutes)
    GROUP BY ALL
)
SELECT cooldown_minutes, alert_type, sum(alerts)::BIGINT AS alert_count, sum(sent)::BIGINT AS sent_count,
       count(*) AS patient_count, max(sent) AS max_sent_per_patient
FROM (SELECT cooldown_minutes, patient_id, alert_type, count(*) AS sent FROM sends GROUP BY ALL)
JOIN alerted USING (patient_id, alert_type)
GROUP BY ALL
