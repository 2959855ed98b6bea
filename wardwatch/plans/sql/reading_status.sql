WITH limits AS (
    SELECT *,
           heart_rate < 40 OR heart_rate > 150 OR spo2 < 85 OR temperature < 35 OR temperature >= 40
               OR systolic_bp < 80 OR systolic_bp > 200 OR diastolic_bp < 50 OR diastolic_bp > 130
               OR respiratory_rate < 8 OR respiratory_rate > 35
               OR glucose_level < 50 OR glucose_level > 250 AS emergency,
           heart_rate < 50 OR heart_rate > 130 OR spo2 < 90 OR temperature >= 39
               OR systolic_bp > 160 OR diastolic_bp > 100
               OR respiratory_rate < 10 OR respiratory_rate > 30 OR glucose_level > 180 AS critical,
           heart_rate < 60 OR heart_rate > 100 OR spo2 < 95 OR temperature < 36 OR temperature > 37.8
               OR systolic_bp > 140 OR diastolic_bp > 90
               OR respiratory_rate < 12 OR respiratory_rate > 20 OR glucose_level > 140 AS warning
    FROM enrich_vitals
)
SELECT patient_id, reading_time,
       CASE WHEN emergency OR (critical AND fall_detected) THEN 'EMERGENCY'
            WHEN critical OR fall_detected THEN 'CRITICAL'
            WHEN warning THEN 'WARNING'
            ELSE 'NORMAL' END AS rule_status,
       CASE rule_status WHEN 'NORMAL' THEN 20 WHEN 'WARNING' THEN 50 WHEN 'CRITICAL' THEN 75
            ELSE 92 END::DOUBLE AS risk_score,
       CASE WHEN risk_score <= 30 THEN 'LOW' WHEN risk_score <= 55 THEN 'MEDIUM'
            WHEN risk_score <= 75 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level
FROM limits
