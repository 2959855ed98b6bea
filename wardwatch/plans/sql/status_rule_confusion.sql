WITH pairs AS (
    SELECT if(fall_detected, ['CRITICAL', 'CRITICAL', 'EMERGENCY', 'EMERGENCY'],
              ['NORMAL', 'WARNING', 'CRITICAL', 'EMERGENCY'])[max(grade) + 1] AS training_status,
           rule_status AS serving_status, patient_id
    FROM graded_readings
    JOIN reading_bands USING (patient_id, reading_time)
    GROUP BY patient_id, reading_time, fall_detected, rule_status
), cells AS (
    SELECT training_status, unnest(['NORMAL', 'WARNING', 'CRITICAL', 'EMERGENCY']) AS serving_status
    FROM (SELECT unnest(['NORMAL', 'WARNING', 'CRITICAL', 'EMERGENCY']) AS training_status)
)
SELECT training_status, serving_status, count(patient_id) AS reading_count
FROM cells
LEFT JOIN pairs USING (training_status, serving_status)
GROUP BY ALL
