-- Each heart rate that has four before it, with those.
SELECT patient_id, event_time AS reading_time, heart_rate AS hr_lag_1,
       lag(heart_rate, 1) OVER by_time AS hr_lag_2, lag(heart_rate, 2) OVER by_time AS hr_lag_3,
       lag(heart_rate, 3) OVER by_time AS hr_lag_4, lag(heart_rate, 4) OVER by_time AS hr_lag_5
FROM winning_vitals
WHERE heart_rate IS NOT NULL
WINDOW by_time AS (PARTITION BY patient_id ORDER BY event_time)
QUALIFY hr_lag_5 IS NOT NULL
