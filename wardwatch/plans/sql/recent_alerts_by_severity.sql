SELECT requested, position, patient_id, alert_time, alert_type, alert_severity, alert_message
FROM recent_alerts
JOIN (VALUES ('critical'), ('High')) requests (requested) ON alert_severity = upper(requested)
