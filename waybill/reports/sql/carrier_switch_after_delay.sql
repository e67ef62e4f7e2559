WITH pairs AS (
    SELECT *, lead(shipment_date) OVER history AS next_date,
           lead(carrier_id) OVER history AS next_carrier_id
    FROM shipments
    WINDOW history AS (PARTITION BY customer_id ORDER BY shipment_date, shipment_id)
)
SELECT carrier_id,
       CASE WHEN actual_delivery_date IS NULL OR actual_delivery_date > next_date THEN 'not_arrived'
            WHEN actual_delivery_date > expected_delivery_date THEN 'late'
            ELSE 'on_time' END AS outcome,
       count(*) AS pair_count, count(*) FILTER (next_carrier_id <> carrier_id) AS switches,
       switches / pair_count AS switch_rate
FROM pairs WHERE next_date IS NOT NULL GROUP BY 1, 2
