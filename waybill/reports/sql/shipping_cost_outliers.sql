WITH valid AS (
    SELECT *, floor(package_weight_kg) AS kilograms
    FROM shipments WHERE package_weight_kg > 0 AND shipping_cost >= 0
), peers AS (
    SELECT carrier_id, kilograms, count(*) AS peer_count,
           list_sort(list(shipping_cost))[(count(*) + 1) // 2] AS median_cost
    FROM valid GROUP BY carrier_id, kilograms
)
SELECT shipment_id, carrier_id, shipping_cost, peer_count, median_cost,
       (shipping_cost - median_cost)::DECIMAL(12, 2) AS excess_cost
FROM valid JOIN peers USING (carrier_id, kilograms)
WHERE shipping_cost > 2 * median_cost
