WITH RECURSIVE days AS (
    SELECT customer_id, warehouse_id, destination_region, shipment_date, count(*) AS n,
           sum(package_weight_kg) AS weight, sum(shipping_cost) AS cost,
           dense_rank() OVER (ORDER BY customer_id, warehouse_id, destination_region) AS lane,
           row_number() OVER (PARTITION BY customer_id, warehouse_id, destination_region
                              ORDER BY shipment_date) AS place
    FROM shipments WHERE package_weight_kg > 0 AND shipping_cost >= 0 AND status <> 'Cancelled'
    GROUP BY customer_id, warehouse_id, destination_region, shipment_date
), walk AS (
    SELECT *, shipment_date AS batch_start FROM days WHERE place = 1
    UNION ALL
    SELECT d.*,
           CASE WHEN d.shipment_date - batch_start > 2 THEN d.shipment_date ELSE batch_start END
    FROM walk JOIN days d ON d.lane = walk.lane AND d.place = walk.place + 1
)
SELECT customer_id, warehouse_id, destination_region, batch_start, max(shipment_date) AS batch_end,
       sum(n)::BIGINT AS shipment_count, sum(weight)::DECIMAL(20, 2) AS total_weight_kg,
       sum(cost)::DECIMAL(22, 2) AS total_shipping_cost
FROM walk GROUP BY ALL HAVING sum(n) >= 2
