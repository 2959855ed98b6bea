SELECT patient_id, reading_time, source_sensor_ids, source_sensor_types,
       heart_rate, spo2, temperature, systolic_bp, diastolic_bp, respiratory_rate, glucose_level,
       battery_level, predicted_status, risk_score, risk_level, alert_type, alert_severity,
       alert_message, predicted_next_heart_rate
FROM scored_readings
QUALIFY reading_time = max(reading_time) OVER (PARTITION BY patient_id)
