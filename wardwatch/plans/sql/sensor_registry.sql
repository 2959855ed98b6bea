SELECT sensor_id, patient_id, sensor_type, topic, reading_time AS last_reading_time, battery_level,
       rule_status AS last_status
FROM source_events
JOIN reading_status USING (patient_id, reading_time)
WHERE trim(sensor_id, ' ') <> ''
QUALIFY 1 = row_number() OVER (PARTITION BY sensor_id ORDER BY reading_time DESC, event_id DESC)
