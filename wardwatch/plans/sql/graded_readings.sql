-- The readings' measurements with their status.
SELECT patient_id, reading_time, source_sensor_ids,
       heart_rate, spo2, temperature, systolic_bp, diastolic_bp, respiratory_rate, glucose_level,
       steps, fall_detected, skin_temperature, battery_level, rule_status
FROM enrich_vitals
JOIN reading_status USING (patient_id, reading_time)
