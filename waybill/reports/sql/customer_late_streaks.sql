WITH arrivals AS (
    SELECT *, actual_delivery_date - expected_delivery_date AS delay,
           row_number() OVER (PARTITION BY customer_id ORDER BY shipment_date, shipment_id) AS place
    FROM shipments WHERE actual_delivery_date IS NOT NULL
), late AS (
    SELECT *, place - row_number() OVER (PARTITION BY customer_id ORDER BY place) AS streak
    FROM arrivals WHERE delay > 0
)
SELECT customer_id, arg_min(shipment_id, place) AS first_shipment_id,
       min(shipment_date) AS first_shipment_date, max(shipment_date) AS last_shipment_date,
       count(*) AS streak_length, sum(delay)::BIGINT AS total_delay_days
FROM late GROUP BY customer_id, streak HAVING count(*) >= 3
