SELECT patient_id, vital, ['NORMAL', 'WARNING', 'CRITICAL', 'EMERGENCY'][grade + 1] AS band,
       count(*) AS reading_count, ['#28a745', '#fd7e14', '#dc3545', '#7b0000'][grade + 1] AS color
FROM reading_bands
GROUP BY patient_id, vital, grade
