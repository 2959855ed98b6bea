SELECT patient_id, event_time AS reading_time, heart_rate,
       if(heart_rate IS NULL, NULL, least(190, greatest(30, heart_rate::DOUBLE
           + CASE WHEN spo2 < 90 THEN 3 WHEN spo2 < 95 THEN 1.5 ELSE 0 END
           + CASE WHEN temperature >= 39 THEN 2 WHEN temperature >= 38 OR temperature < 35.5 THEN 1 ELSE 0 END
           + CASE WHEN respiratory_rate >= 30 THEN 1.5 WHEN respiratory_rate <= 10 THEN -1 ELSE 0 END)))
           AS predicted_next_heart_rate
FROM winning_vitals
