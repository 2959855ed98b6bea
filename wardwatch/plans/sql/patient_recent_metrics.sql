SELECT row_number() OVER (ORDER BY window_start DESC)::INT AS position, *
FROM minute_metrics
WHERE patient_id = 'pt-0000001'
QUALIFY position <= 20
