SELECT patient_id, reading_time AS alert_time, alert_type, alert_severity, alert_message,
       predicted_status, risk_score, is_anomaly, fall_detected, heart_rate, spo2, temperature,
       systolic_bp, diastolic_bp, respiratory_rate
FROM scored_readings
WHERE alert_severity IN ('HIGH', 'CRITICAL')
