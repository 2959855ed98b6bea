SELECT repaired.*, earlier.rule_status AS previous_status,
       CASE WHEN earlier.rule_status IS NULL THEN 'inserted'
            WHEN repaired IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM graded_readings repaired
LEFT JOIN punctual_graded_readings earlier
    ON earlier.patient_id = repaired.patient_id AND earlier.reading_time = repaired.reading_time
