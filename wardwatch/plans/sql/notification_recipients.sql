SELECT patient_id, sent_at, doctor_id, alert_type, alert_severity, trim(email, ' ') AS recipient_email
FROM cooldown_outbox
JOIN doctors ON trim(email, ' ') <> ''
