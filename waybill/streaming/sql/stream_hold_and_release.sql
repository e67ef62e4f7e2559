WITH known AS (
    SELECT customer_id, min(loaded_at) AS known_at
    FROM customer_intake WHERE customer_name IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT DISTINCT intake_id, shipment_id, customer_id, loaded_at, known_at,
           CASE WHEN (shipment_id IS NOT NULL AND customer_id IS NOT NULL
                      AND warehouse_id IS NOT NULL AND package_weight_kg > 0
                      AND shipping_cost >= 0) IS NOT TRUE THEN 'rejected'
                WHEN known_at IS NULL THEN 'held' ELSE 'released' END AS state
    FROM shipment_intake LEFT JOIN known USING (customer_id)
)
SELECT intake_id, shipment_id, customer_id, state,
       CASE WHEN state = 'released' THEN greatest(loaded_at, known_at) END AS released_at,
       (epoch_us(released_at) - epoch_us(loaded_at)) / 3600e6 AS held_hours
FROM judged
