SELECT row_id, track, recording_id,
       lag(rate, 1) OVER series AS hr_lag_1, lag(rate, 2) OVER series AS hr_lag_2,
       lag(rate, 3) OVER series AS hr_lag_3, lag(rate, 4) OVER series AS hr_lag_4,
       lag(rate, 5) OVER series AS hr_lag_5, rate AS next_heart_rate
FROM (UNPIVOT heart_rate_series ON t1, t2, t3, t4 INTO NAME track VALUE rate)
WHERE isfinite(rate)
WINDOW series AS (PARTITION BY recording_id, track ORDER BY row_id)
QUALIFY hr_lag_5 IS NOT NULL
