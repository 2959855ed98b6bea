WITH totals AS (
    SELECT training_status AS label, reading_count AS hits,
           sum(reading_count) OVER (PARTITION BY training_status)::BIGINT AS support,
           sum(reading_count) OVER (PARTITION BY serving_status) AS predicted
    FROM status_rule_confusion
    QUALIFY training_status = serving_status AND support + predicted > 0
), classes AS (
    SELECT label, support,
           coalesce(hits / nullif(predicted, 0), 0) AS precision_score,
           coalesce(hits / nullif(support, 0), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
               AS f1_score
    FROM totals
), report AS (
    SELECT * FROM classes
    UNION ALL
    SELECT 'macro', sum(support)::BIGINT, avg(COLUMNS('.*_score')) FROM classes
    UNION ALL
    SELECT 'weighted', sum(support)::BIGINT, sum(COLUMNS('.*_score') * support) / sum(support) FROM classes
)
SELECT *, (SELECT sum(hits) / sum(support) FROM totals) AS accuracy FROM report WHERE support IS NOT NULL
