SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY reading_time DESC)::INT AS position,
       reading_time, heart_rate, spo2, temperature, systolic_bp, diastolic_bp, respiratory_rate, glucose_level,
       rule_status
FROM scored_readings
JOIN roster_patients USING (patient_id)
QUALIFY position <= 20
