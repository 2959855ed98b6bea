-- Each event with a patient and a time once, with non-finite numbers as null.
SELECT DISTINCT * REPLACE (
    if(isfinite(battery_level), battery_level, NULL) AS battery_level,
    if(isfinite(spo2), spo2, NULL) AS spo2,
    if(isfinite(temperature), temperature, NULL) AS temperature,
    if(isfinite(glucose_level), glucose_level, NULL) AS glucose_level,
    if(isfinite(skin_temperature), skin_temperature, NULL) AS skin_temperature,
    if(isfinite(weight), weight, NULL) AS weight,
    if(isfinite(height), height, NULL) AS height,
    if(isfinite(bmi), bmi, NULL) AS bmi,
    if(isfinite(sleep_duration), sleep_duration, NULL) AS sleep_duration)
FROM monitored_events
WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
