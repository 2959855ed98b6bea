-- The vitals event of each reading.
SELECT * FROM usable_events
WHERE topic = 'health.vitals'
QUALIFY event_id = max(event_id) OVER (PARTITION BY patient_id, event_time)
