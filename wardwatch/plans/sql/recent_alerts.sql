SELECT row_number() OVER (ORDER BY alert_time DESC, patient_id)::INT AS position,
       patient_id, alert_time, strftime(alert_time, '%Y-%m-%d %H:%M:%S') AS alert_time_text,
       alert_type, alert_severity, alert_message, heart_rate, spo2, temperature
FROM patient_alerts
JOIN roster_patients USING (patient_id)
QUALIFY position <= 20
