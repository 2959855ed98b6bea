WITH numbers AS (
    SELECT patient_id, reading_time, fall_detected,
           heart_rate, spo2, temperature, systolic_bp, diastolic_bp, respiratory_rate, glucose_level,
           skin_temperature, battery_level, age, weight, height, bmi, steps, sleep_duration
    FROM enrich_vitals
), filled AS (
    SELECT patient_id, reading_time, fall_detected,
           coalesce(COLUMNS(* EXCLUDE (patient_id, reading_time, fall_detected)),
                    median(COLUMNS(* EXCLUDE (patient_id, reading_time, fall_detected))) OVER ()) AS 'x_\0'
    FROM numbers
)
SELECT patient_id, reading_time,
       coalesce((COLUMNS('^x_(.*)') - avg(COLUMNS('^x_(.*)')) OVER ())
                / nullif(stddev_pop(COLUMNS('^x_(.*)')) OVER (), 0), 0) AS '\1',
       fall_detected::INT AS fall_detected
FROM filled
