WITH days AS (
    SELECT carrier_id, actual_delivery_date AS arrival_date, count(*) AS arrivals,
           count(*) FILTER (actual_delivery_date <= expected_delivery_date) AS on_time_arrivals
    FROM shipments WHERE actual_delivery_date IS NOT NULL GROUP BY ALL
)
SELECT d.*,
       sum(e.on_time_arrivals) FILTER (d.arrival_date - e.arrival_date < 7)
           / sum(e.arrivals) FILTER (d.arrival_date - e.arrival_date < 7) AS on_time_rate_7d,
       sum(e.on_time_arrivals) / sum(e.arrivals) AS on_time_rate_28d
FROM days d
JOIN days e ON e.carrier_id = d.carrier_id AND d.arrival_date - e.arrival_date BETWEEN 0 AND 27
GROUP BY ALL
