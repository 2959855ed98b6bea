WITH measured AS (
    SELECT row_id, if(isfinite(spo2), spo2, NULL) AS s, if(isfinite(pr), pr, NULL) AS p,
           if(isfinite(oxy_flow), oxy_flow, NULL) AS f
    FROM oxygen_therapy
)
SELECT row_id, coalesce(s, median(s) OVER ()) AS spo2, coalesce(p, median(p) OVER ()) AS heart_rate,
       coalesce(f, median(f) OVER ()) AS oxy_flow,
       (list_count([spo2, heart_rate, oxy_flow]) - list_count([s, p, f]))::INT AS filled_count
FROM measured
