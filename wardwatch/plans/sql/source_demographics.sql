SELECT source, row_id, age, gender, weight,
       if(source = 'wearable_health' AND max(height) OVER (PARTITION BY source) > 3, height / 100, height)
           AS height,
       bmi, sleep_duration, stress_level, medical_conditions AS chronic_condition
FROM study_cells
WHERE source IN ('vital_surveys', 'wearable_health')
