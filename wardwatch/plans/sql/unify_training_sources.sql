SELECT source, row_id, heart_rate, spo2, temperature, systolic_bp, diastolic_bp, respiratory_rate,
       NULL::DOUBLE AS glucose_level, skin_temperature, battery_level,
       if(fall_detection = 'Yes', 1, 0) AS fall_detected,
       coalesce(100 - health_score,
                CASE risk_category WHEN 'Low Risk' THEN 25 WHEN 'Medium Risk' THEN 55
                     WHEN 'High Risk' THEN 80 WHEN 'Critical Risk' THEN 95 END,
                CASE target_health_status WHEN 'Healthy' THEN 25 WHEN 'Unhealthy' THEN 75 END) AS risk_score,
       anomaly_flag
FROM study_cells
UNION ALL BY NAME
SELECT 'oxygen_therapy' AS source, row_id, heart_rate, spo2, 0 AS fall_detected FROM impute_oxygen_readings
