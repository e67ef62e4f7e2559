WITH merged AS (
    SELECT * FROM shipments WHERE shipment_id NOT IN (SELECT shipment_id FROM shipment_changes)
    UNION ALL
    SELECT * EXCLUDE (change_id, op, changed_at, received_at) FROM shipment_changes
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY change_id DESC) = 1 AND op <> 'D'
), numbered AS (
    SELECT is_after, shipment_id, customer_id, (row_number() OVER history)::INT AS number,
           lag(shipment_date) OVER history AS previous
    FROM (SELECT *, false AS is_after FROM shipments UNION ALL SELECT *, true FROM merged)
    WHERE package_weight_kg > 0 AND shipping_cost >= 0
    WINDOW history AS (PARTITION BY is_after, customer_id ORDER BY shipment_date, shipment_id)
)
SELECT a.shipment_id, a.customer_id, a.number AS customer_shipment_number,
       a.previous AS previous_shipment_date, b.number AS old_shipment_number
FROM (FROM numbered WHERE is_after) a
LEFT JOIN (FROM numbered WHERE NOT is_after) b ON b.shipment_id = a.shipment_id
WHERE a.customer_id IS DISTINCT FROM b.customer_id OR a.number IS DISTINCT FROM b.number
   OR a.previous IS DISTINCT FROM b.previous
