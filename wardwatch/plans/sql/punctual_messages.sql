-- The decoded messages that arrived within 30 seconds.
SELECT * FROM decode_sensor_messages WHERE received_at <= event_time + INTERVAL 30 SECONDS
