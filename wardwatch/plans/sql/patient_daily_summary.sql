WITH dated AS (
    SELECT *, reading_time::DATE AS reading_date,
           lag(rule_status) OVER (PARTITION BY patient_id, reading_date ORDER BY reading_time) AS previous
    FROM graded_readings
)
SELECT patient_id, reading_date, count(*) AS reading_count,
       count(DISTINCT date_trunc('minute', reading_time)) AS monitored_minutes,
       avg(heart_rate) AS avg_heart_rate, min(spo2) AS min_spo2, max(temperature) AS max_temperature,
       count(*) FILTER (rule_status = 'NORMAL') AS normal_count,
       count(*) FILTER (rule_status = 'WARNING') AS warning_count,
       count(*) FILTER (rule_status = 'CRITICAL') AS critical_count,
       count(*) FILTER (rule_status = 'EMERGENCY') AS emergency_count,
       count(*) FILTER (rule_status <> previous) AS status_changes
FROM dated
GROUP BY ALL
