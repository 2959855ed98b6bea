SELECT v.event_id AS vitals_event_id, t.topic, m.event_id AS match_event_id, v.patient_id,
       v.event_time AS reading_time, epoch_us(m.event_time) - epoch_us(v.event_time) AS offset_micros
FROM usable_events v
JOIN (
    SELECT event_id,
           unnest(['health.blood_pressure', 'health.glucose', 'health.activity', 'health.fall_safety']) AS topic
    FROM usable_events e
    WHERE e.topic = 'health.vitals'
) t USING (event_id)
LEFT JOIN usable_events m
    ON m.topic = t.topic AND m.patient_id = v.patient_id
   AND epoch_us(m.event_time) BETWEEN epoch_us(v.event_time) - 10000000 AND epoch_us(v.event_time) + 10000000
