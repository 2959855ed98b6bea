-- The alerts that pass the cooldown.
SELECT patient_id, alert_time AS sent_at, alert_type, alert_severity, alert_message
FROM patient_alerts
JOIN notify_cooldown USING (patient_id, alert_time, alert_type)
WHERE sent
