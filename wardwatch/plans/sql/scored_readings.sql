-- Every reading with its scores by the rules.
SELECT r.*, rule_status, rule_status AS predicted_status, risk_score, risk_level,
       false AS is_anomaly, 0::DOUBLE AS anomaly_score, 'NONE' AS anomaly_type,
       predicted_next_heart_rate, a.alert_type, alert_severity, alert_message, '1.0.0' AS model_version
FROM enrich_vitals r
JOIN reading_status USING (patient_id, reading_time)
JOIN reading_alerts a USING (patient_id, reading_time)
JOIN alert_messages USING (patient_id, reading_time)
JOIN rule_heart_rate_forecast USING (patient_id, reading_time)
