SELECT v.patient_id, v.event_time AS reading_time,
       v.sensor_id AS vitals_sensor_id, b.sensor_id AS bp_sensor_id, g.sensor_id AS glucose_sensor_id,
       a.sensor_id AS activity_sensor_id, f.sensor_id AS fall_sensor_id,
       concat_ws(',', v.sensor_id, b.sensor_id, g.sensor_id, a.sensor_id, f.sensor_id)
           AS source_sensor_ids,
       concat_ws(',', v.sensor_type, b.sensor_type, g.sensor_type, a.sensor_type, f.sensor_type)
           AS source_sensor_types,
       v.heart_rate, v.spo2, v.temperature, v.respiratory_rate,
       coalesce(b.systolic_bp, 120) AS systolic_bp, coalesce(b.diastolic_bp, 80) AS diastolic_bp,
       coalesce(g.glucose_level, 100) AS glucose_level,
       coalesce(a.steps, 0) AS steps, coalesce(a.activity_level, 'Unknown') AS activity_level,
       coalesce(a.exercise_type, 'None') AS exercise_type,
       coalesce(a.exercise_intensity, 'Low') AS exercise_intensity,
       coalesce(f.fall_detected, false) AS fall_detected,
       coalesce(f.skin_temperature, 36) AS skin_temperature,
       least(coalesce(v.battery_level, 100), coalesce(b.battery_level, 100),
             coalesce(g.battery_level, 100), coalesce(a.battery_level, 100),
             coalesce(f.battery_level, 100)) AS battery_level,
       v.age, v.gender, v.weight, v.height, v.bmi, v.chronic_condition, v.smoker, v.medication,
       v.stress_level, v.sleep_duration, v.sleep_quality, v.predicted_disease_simulated
FROM winning_vitals v
LEFT JOIN source_events b ON b.reading_id = v.event_id AND b.topic = 'health.blood_pressure'
LEFT JOIN source_events g ON g.reading_id = v.event_id AND g.topic = 'health.glucose'
LEFT JOIN source_events a ON a.reading_id = v.event_id AND a.topic = 'health.activity'
LEFT JOIN source_events f ON f.reading_id = v.event_id AND f.topic = 'health.fall_safety'
