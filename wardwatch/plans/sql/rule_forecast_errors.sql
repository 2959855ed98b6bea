WITH pairs AS (
    SELECT predicted_next_heart_rate AS "rule", heart_rate::DOUBLE AS "last_value",
           lead(heart_rate) OVER by_time AS truth
    FROM rule_heart_rate_forecast
    WHERE heart_rate IS NOT NULL
    WINDOW by_time AS (PARTITION BY patient_id ORDER BY reading_time)
    QUALIFY lead(reading_time) OVER by_time <= reading_time + INTERVAL 30 SECONDS
)
SELECT method, count(*) AS pair_count, avg(abs(truth - forecast)) AS mae,
       sqrt(avg((truth - forecast) ** 2)) AS rmse,
       if(var_pop(truth) = 0, (rmse = 0)::DOUBLE, 1 - rmse ** 2 / var_pop(truth)) AS r2
FROM (UNPIVOT pairs ON "rule", "last_value" INTO NAME method VALUE forecast)
GROUP BY method
