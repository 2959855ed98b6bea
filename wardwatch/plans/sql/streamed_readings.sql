-- The readings without their profile and single sensor ids.
SELECT patient_id, reading_time, source_sensor_ids, source_sensor_types, heart_rate, spo2, temperature,
       respiratory_rate, systolic_bp, diastolic_bp, glucose_level, steps, activity_level, exercise_type,
       exercise_intensity, fall_detected, skin_temperature, battery_level
FROM enrich_vitals
