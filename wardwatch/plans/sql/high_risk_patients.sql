SELECT patient_id, reading_time, predicted_status, risk_score, risk_level, alert_type, alert_severity,
       alert_message
FROM latest_patient_status
JOIN roster_patients USING (patient_id)
WHERE alert_severity IN ('HIGH', 'CRITICAL') OR risk_level IN ('HIGH', 'CRITICAL')
