WITH falls AS (
    SELECT patient_id, event_time AS fall_time, min(received_at) AS first_received_at
    FROM usable_events
    WHERE topic = 'health.fall_safety' AND fall_detected
    GROUP BY patient_id, event_time
    HAVING NOT bool_or(event_id IN (SELECT event_id FROM source_events))
)
SELECT f.patient_id, fall_time, if(count(v.event_id) = 0, 'no_vitals', 'displaced') AS reason,
       count(v.event_id) AS nearby_readings, first_received_at
FROM falls f
LEFT JOIN winning_vitals v
    ON v.patient_id = f.patient_id
   AND v.event_time BETWEEN fall_time - INTERVAL 10 SECONDS AND fall_time + INTERVAL 10 SECONDS
GROUP BY f.patient_id, fall_time, first_received_at
