-- The events that each reading is made of: its vitals event and the nearest of every other topic.
SELECT event_id AS reading_id, event_time AS reading_time, * FROM winning_vitals
UNION ALL
SELECT v.event_id, v.event_time, e.*
FROM winning_vitals v
JOIN interval_matches m ON m.vitals_event_id = v.event_id
JOIN usable_events e ON e.event_id = m.match_event_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY v.event_id, e.topic
    ORDER BY abs(m.offset_micros), e.event_time DESC, e.sensor_id DESC NULLS LAST, e.event_id DESC)
