SELECT sensor_id, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS silent_from,
       event_time AS silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (SELECT DISTINCT sensor_id, event_time FROM sensor_events)
WHERE event_time IS NOT NULL AND trim(sensor_id, ' ') <> ''
QUALIFY silent_seconds > 60
