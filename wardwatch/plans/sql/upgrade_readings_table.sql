SELECT patient_id, reading_time,
       if(year(reading_time) >= 2025, COLUMNS('.*sensor_(id|ids|types)$'), NULL) AS '\0',
       heart_rate, spo2, temperature, systolic_bp, diastolic_bp, respiratory_rate, glucose_level,
       battery_level
FROM enrich_vitals
