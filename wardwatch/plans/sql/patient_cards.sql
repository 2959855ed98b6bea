SELECT patient_id, coalesce(predicted_status, 'WAITING') AS status, coalesce(risk_score, 0) AS risk_score,
       risk_level, heart_rate, spo2, temperature, alert_type, alert_severity,
       coalesce(battery_level < 15 AND battery_level <> 0, false) AS low_battery,
       coalesce(strftime(reading_time, '%Y-%m-%d %H:%M:%S'), '') AS reading_time_text
FROM roster_patients
LEFT JOIN latest_patient_status USING (patient_id)
