SELECT row_number() OVER (ORDER BY sensor_id)::INT AS position, * EXCLUDE (last_reading_time),
       strftime(last_reading_time, '%Y-%m-%d %H:%M:%S') AS last_reading_text
FROM sensor_registry
QUALIFY position <= 100
