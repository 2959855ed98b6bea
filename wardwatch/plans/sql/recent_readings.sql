SELECT row_number() OVER (ORDER BY reading_time DESC, patient_id)::INT AS position,
       patient_id, reading_time, strftime(reading_time, '%Y-%m-%d %H:%M:%S') AS reading_time_text,
       heart_rate, spo2, temperature, systolic_bp, diastolic_bp, respiratory_rate, source_sensor_ids,
       rule_status, risk_score, alert_severity
FROM scored_readings
JOIN roster_patients USING (patient_id)
QUALIFY position <= 20
