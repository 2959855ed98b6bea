WITH arrivals AS (
    SELECT *,
           max(event_time) OVER (
               PARTITION BY topic ORDER BY epoch_us(received_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM (SELECT DISTINCT * FROM sensor_events WHERE event_time IS NOT NULL)
)
SELECT topic, received_at::DATE AS received_date, count(*) AS event_count,
       count(*) FILTER (received_at > event_time + INTERVAL 30 SECONDS) AS late_count,
       count(*) FILTER (event_time < newest - INTERVAL 30 SECONDS) AS behind_count,
       max(epoch_us(received_at) - epoch_us(event_time)) AS max_delay_micros
FROM arrivals
GROUP BY ALL
