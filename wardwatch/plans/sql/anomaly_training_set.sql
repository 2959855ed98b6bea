SELECT source, row_id,
       coalesce(heart_rate, median(heart_rate) OVER (), 0) AS heart_rate,
       coalesce(spo2, median(spo2) OVER (), 0) AS spo2,
       coalesce(temperature, median(temperature) OVER (), 0) AS temperature,
       coalesce(systolic_bp, median(systolic_bp) OVER (), 0) AS systolic_bp,
       coalesce(diastolic_bp, median(diastolic_bp) OVER (), 0) AS diastolic_bp,
       coalesce(respiratory_rate, median(respiratory_rate) OVER (), 0) AS respiratory_rate,
       coalesce(glucose_level, median(glucose_level) OVER (), 0) AS glucose_level,
       coalesce(skin_temperature, median(skin_temperature) OVER (), 0) AS skin_temperature,
       coalesce(battery_level, median(battery_level) OVER (), 0) AS battery_level,
       if(anomaly_flag = 1, 1, 0) AS anomaly_label
FROM unify_training_sources
WHERE source IN ('wearable_health', 'device_targets', 'oxygen_therapy')
