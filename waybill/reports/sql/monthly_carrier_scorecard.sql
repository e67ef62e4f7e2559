WITH months AS (
    SELECT carrier_id, date_trunc('month', shipment_date)::DATE AS month_start, carrier_name,
           service_level, count(*) AS shipment_count,
           sum(shipping_cost)::DECIMAL(22, 2) AS total_shipping_cost,
           avg((actual_delivery_date <= expected_delivery_date)::INT) AS on_time_rate,
           avg(actual_delivery_date - expected_delivery_date) AS avg_delay_days
    FROM shipments LEFT JOIN carriers USING (carrier_id) GROUP BY ALL
)
SELECT m.*,
       CASE WHEN m.on_time_rate IS NOT NULL THEN 1 + (
           SELECT count(*) FROM months rival
           WHERE rival.month_start = m.month_start AND rival.on_time_rate > m.on_time_rate
       ) END::INT AS on_time_rank,
       p.on_time_rate AS previous_on_time_rate
FROM months m
LEFT JOIN months p
    ON p.carrier_id = m.carrier_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
