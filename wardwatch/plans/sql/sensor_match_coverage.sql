WITH per_reading AS (
    SELECT patient_id, topic, count(match_event_id) AS matches, min(abs(offset_micros)) AS gap
    FROM interval_matches
    WHERE vitals_event_id IN (SELECT event_id FROM winning_vitals)
    GROUP BY patient_id, topic, vitals_event_id
)
SELECT patient_id, topic, count(*) AS reading_count, count(*) FILTER (matches > 0) AS matched_count,
       count(*) FILTER (matches > 1) AS ambiguous_count, avg(gap / 1e6) AS mean_gap_seconds
FROM per_reading
GROUP BY ALL
