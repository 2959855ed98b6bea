WITH bands AS (
    SELECT source, row_id, v.vital, coalesce(arg_min(grade, precedence), 3) AS grade
    FROM (
        UNPIVOT (SELECT * FROM unify_training_sources)
        ON heart_rate, spo2, temperature, systolic_bp, diastolic_bp, respiratory_rate, glucose_level
        INTO NAME vital VALUE measured
    ) v
    LEFT JOIN band_ranges r ON r.vital = v.vital AND measured BETWEEN low AND high
    GROUP BY ALL
), worst AS (
    SELECT source, row_id, max(grade) AS grade FROM bands GROUP BY ALL
)
SELECT source, row_id, ['NORMAL', 'WARNING', 'CRITICAL', 'EMERGENCY'][coalesce(grade, 0) + 1] AS vitals_status,
       if(fall_detected = 1, if(grade >= 2, 'EMERGENCY', 'CRITICAL'), vitals_status) AS status,
       if(source = 'device_targets', if(target_health_status = 'Unhealthy', 'WARNING', 'NORMAL'), NULL)
           AS target_status
FROM unify_training_sources
LEFT JOIN worst USING (source, row_id)
LEFT JOIN study_cells USING (source, row_id)
