-- The five text tables under common names, with the cells marked n_ read as numbers.
WITH written AS (
    SELECT 'ward_monitoring' AS source, row_id, heart_rate_bpm AS n_heart_rate, spo2_level AS n_spo2,
           body_temperature_c AS n_temperature, systolic_blood_pressure_mmhg AS n_systolic_bp,
           diastolic_blood_pressure_mmhg AS n_diastolic_bp, fall_detection
    FROM ward_monitoring
    UNION ALL BY NAME
    SELECT 'vital_surveys' AS source, row_id, heart_rate AS n_heart_rate, oxygen_saturation AS n_spo2,
           body_temperature AS n_temperature, systolic_blood_pressure AS n_systolic_bp,
           diastolic_blood_pressure AS n_diastolic_bp, respiratory_rate AS n_respiratory_rate,
           age AS n_age, weight_kg AS n_weight, height_m AS n_height, derived_bmi AS n_bmi, gender,
           risk_category
    FROM vital_surveys
    UNION ALL BY NAME
    SELECT 'wearable_health' AS source, row_id, heart_rate AS n_heart_rate, blood_oxygen_level AS n_spo2,
           skin_temperature AS n_temperature, skin_temperature AS n_skin_temperature, age AS n_age,
           weight AS n_weight, height AS n_height, sleep_duration AS n_sleep_duration,
           health_score AS n_health_score, anomaly_flag AS n_anomaly_flag, gender, stress_level,
           medical_conditions
    FROM wearable_health
    UNION ALL BY NAME
    SELECT 'device_targets' AS source, row_id, heart_rate_bpm AS n_heart_rate,
           temperature_c AS n_temperature, systolic_bp_mmhg AS n_systolic_bp,
           diastolic_bp_mmhg AS n_diastolic_bp, device_battery_level AS n_battery_level, target_health_status
    FROM device_targets
    UNION ALL BY NAME
    SELECT 'spot_checks' AS source, row_id, pulse AS n_heart_rate, spo2 AS n_spo2,
           body_temperature AS n_temperature
    FROM spot_checks
)
SELECT *,
       if(regexp_full_match(COLUMNS('^n_(.*)'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(COLUMNS('^n_(.*)') AS DOUBLE)),
          try_cast(COLUMNS('^n_(.*)') AS DOUBLE), NULL) AS '\1'
FROM written
