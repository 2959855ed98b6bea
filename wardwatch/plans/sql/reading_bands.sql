-- The training band of each vital of each reading.
SELECT patient_id, reading_time, v.vital, coalesce(arg_min(grade, precedence), 3) AS grade
FROM (
    UNPIVOT (SELECT * FROM enrich_vitals)
    ON heart_rate, spo2, temperature, systolic_bp, diastolic_bp, respiratory_rate, glucose_level
    INTO NAME vital VALUE measured
) v
LEFT JOIN band_ranges r ON r.vital = v.vital AND measured BETWEEN low AND high
GROUP BY ALL
