WITH categories AS (
    SELECT patient_id, reading_time, unnest(range(9)) AS feature_no,
           coalesce(unnest([gender, activity_level, exercise_type, exercise_intensity, stress_level,
                            sleep_quality, chronic_condition, smoker, medication]), 'Unknown') AS category
    FROM enrich_vitals
), vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY feature_no, category) - 1)::INT AS slot
    FROM (SELECT DISTINCT feature_no, category FROM categories WHERE reading_time < '2025-12-31 00:00:00+00')
)
SELECT patient_id, reading_time, coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots,
       (SELECT count(*)::INT FROM vocabulary) AS slot_count
FROM categories
LEFT JOIN vocabulary USING (feature_no, category)
GROUP BY patient_id, reading_time
