WITH levels AS (
    SELECT sensor_id, event_time, arg_max(battery_level, event_id) AS level
    FROM sensor_events
    WHERE event_time IS NOT NULL AND trim(sensor_id, ' ') <> ''
      AND isfinite(battery_level) AND battery_level <> 0
    GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (level >= 15) OVER by_time AS spell, lead(event_time) OVER by_time AS next_time
    FROM levels
    WINDOW by_time AS (PARTITION BY sensor_id ORDER BY event_time)
)
SELECT sensor_id, min(event_time) AS started_at, max(event_time) AS last_low_at, count(*) AS event_count,
       min(level) AS min_battery, last(next_time ORDER BY event_time) AS recovered_at
FROM numbered
WHERE level < 15
GROUP BY sensor_id, spell
