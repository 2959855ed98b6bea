WITH loads AS (
    SELECT patient_id,
           max(event_time) FILTER (received_at <= event_time + INTERVAL 30 SECONDS) AS stored_time,
           max(event_time) FILTER (received_at > event_time + INTERVAL 30 SECONDS) AS delayed_time
    FROM winning_vitals
    GROUP BY ALL
)
SELECT patient_id, reading_time, heart_rate, spo2, predicted_status AS rule_status, risk_score,
       CASE WHEN stored_time IS NULL THEN 'inserted' WHEN delayed_time IS NULL THEN 'untouched'
            WHEN delayed_time >= stored_time THEN 'updated' ELSE 'skipped' END AS merge_action,
       stored_time AS previous_reading_time
FROM latest_patient_status
JOIN loads USING (patient_id)
