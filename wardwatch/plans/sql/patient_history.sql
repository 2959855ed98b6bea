SELECT row_number() OVER (ORDER BY reading_time DESC)::INT AS position, patient_id, reading_time,
       heart_rate, spo2, temperature, systolic_bp, diastolic_bp, respiratory_rate, glucose_level,
       steps, fall_detected, battery_level, rule_status, risk_score, alert_type, predicted_next_heart_rate
FROM scored_readings
WHERE patient_id = 'pt-0000001'
QUALIFY position <= 50
