SELECT patient_id, date_trunc('minute', reading_time) AS window_start, count(*) AS reading_count,
       round(avg(heart_rate)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_heart_rate,
       round(min(spo2)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS min_spo2,
       round(max(temperature)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS max_temperature,
       max(systolic_bp) AS max_systolic_bp, max(risk_score) AS max_risk_score,
       count(*) FILTER (alert_severity IN ('HIGH', 'CRITICAL')) AS high_or_critical_alerts
FROM scored_readings
GROUP BY ALL
