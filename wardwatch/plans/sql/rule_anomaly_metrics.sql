WITH trials AS (
    SELECT unnest(['WARNING', 'CRITICAL', 'EMERGENCY']) AS min_status,
           unnest([status <> 'NORMAL', status IN ('CRITICAL', 'EMERGENCY'), status = 'EMERGENCY']) AS flagged,
           anomaly_label = 1 AS actual
    FROM anomaly_training_set
    JOIN training_status_labels USING (source, row_id)
)
SELECT min_status,
       count(*) FILTER (flagged AND actual) AS true_positives,
       count(*) FILTER (flagged AND NOT actual) AS false_positives,
       count(*) FILTER (NOT flagged AND actual) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT actual) AS true_negatives,
       coalesce(avg(flagged::INT), 0) AS flagged_ratio,
       coalesce(avg(actual::INT) FILTER (flagged), 0) AS precision_score,
       coalesce(avg(flagged::INT) FILTER (actual), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
FROM (VALUES ('WARNING'), ('CRITICAL'), ('EMERGENCY')) limits (min_status)
LEFT JOIN trials USING (min_status)
GROUP BY min_status
