WITH valid AS (
    SELECT *,
           if(topic = 'health.vitals', body, NULL) AS vitals,
           if(topic = 'health.blood_pressure', body, NULL) AS bp,
           if(topic = 'health.glucose', body, NULL) AS glucose,
           if(topic = 'health.activity', body, NULL) AS activity,
           if(topic = 'health.fall_safety', body, NULL) AS fall
    FROM checked_messages
    WHERE reason IS NULL OR reason = 'late'
)
SELECT message_id AS event_id,
       topic,
       body ->> 'patient_id' AS patient_id,
       body ->> 'sensor_id' AS sensor_id,
       body ->> 'sensor_type' AS sensor_type,
       event_time,
       received_at,
       if(json_type(body, 'battery_level') SIMILAR TO 'U?BIGINT|DOUBLE',
          try_cast(body ->> 'battery_level' AS DOUBLE), NULL) AS battery_level,
       if(json_type(vitals, 'heart_rate') LIKE '%BIGINT',
          try_cast(vitals ->> 'heart_rate' AS INT), NULL) AS heart_rate,
       if(json_type(vitals, 'spo2') SIMILAR TO 'U?BIGINT|DOUBLE',
          try_cast(vitals ->> 'spo2' AS DOUBLE), NULL) AS spo2,
       if(json_type(vitals, 'temperature') SIMILAR TO 'U?BIGINT|DOUBLE',
          try_cast(vitals ->> 'temperature' AS DOUBLE), NULL) AS temperature,
       if(json_type(vitals, 'respiratory_rate') LIKE '%BIGINT',
          try_cast(vitals ->> 'respiratory_rate' AS INT), NULL) AS respiratory_rate,
       if(json_type(bp, 'systolic_bp') LIKE '%BIGINT',
          try_cast(bp ->> 'systolic_bp' AS INT), NULL) AS systolic_bp,
       if(json_type(bp, 'diastolic_bp') LIKE '%BIGINT',
          try_cast(bp ->> 'diastolic_bp' AS INT), NULL) AS diastolic_bp,
       if(json_type(glucose, 'glucose_level') SIMILAR TO 'U?BIGINT|DOUBLE',
          try_cast(glucose ->> 'glucose_level' AS DOUBLE), NULL) AS glucose_level,
       if(json_type(activity, 'steps') LIKE '%BIGINT',
          try_cast(activity ->> 'steps' AS INT), NULL) AS steps,
       activity ->> 'activity_level' AS activity_level,
       activity ->> 'exercise_type' AS exercise_type,
       activity ->> 'exercise_intensity' AS exercise_intensity,
       if(json_type(fall, 'fall_detected') = 'BOOLEAN',
          try_cast(fall ->> 'fall_detected' AS BOOLEAN), NULL) AS fall_detected,
       if(json_type(fall, 'skin_temperature') SIMILAR TO 'U?BIGINT|DOUBLE',
          try_cast(fall ->> 'skin_temperature' AS DOUBLE), NULL) AS skin_temperature,
       if(json_type(vitals, 'age') LIKE '%BIGINT',
          try_cast(vitals ->> 'age' AS INT), NULL) AS age,
       vitals ->> 'gender' AS gender,
       if(json_type(vitals, 'weight') SIMILAR TO 'U?BIGINT|DOUBLE',
          try_cast(vitals ->> 'weight' AS DOUBLE), NULL) AS weight,
       if(json_type(vitals, 'height') SIMILAR TO 'U?BIGINT|DOUBLE',
          try_cast(vitals ->> 'height' AS DOUBLE), NULL) AS height,
       if(json_type(vitals, 'bmi') SIMILAR TO 'U?BIGINT|DOUBLE',
          try_cast(vitals ->> 'bmi' AS DOUBLE), NULL) AS bmi,
       vitals ->> 'chronic_condition' AS chronic_condition,
       vitals ->> 'smoker' AS smoker,
       vitals ->> 'medication' AS medication,
       vitals ->> 'stress_level' AS stress_level,
       if(json_type(vitals, 'sleep_duration') SIMILAR TO 'U?BIGINT|DOUBLE',
          try_cast(vitals ->> 'sleep_duration' AS DOUBLE), NULL) AS sleep_duration,
       vitals ->> 'sleep_quality' AS sleep_quality,
       vitals ->> 'predicted_disease_simulated' AS predicted_disease_simulated
FROM valid
