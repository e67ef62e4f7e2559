WITH current AS (
    SELECT * FROM shipment_intake
    WHERE shipment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY intake_id DESC) = 1
), compared AS (
    SELECT i.shipment_id, intake_id, s.shipment_id IS NULL AS is_new, concat_ws(',',
        CASE WHEN i.customer_id IS DISTINCT FROM s.customer_id THEN 'customer_id' END,
        CASE WHEN i.warehouse_id IS DISTINCT FROM s.warehouse_id THEN 'warehouse_id' END,
        CASE WHEN i.carrier_id IS DISTINCT FROM s.carrier_id THEN 'carrier_id' END,
        CASE WHEN i.shipment_date IS DISTINCT FROM s.shipment_date THEN 'shipment_date' END,
        CASE WHEN i.expected_delivery_date IS DISTINCT FROM s.expected_delivery_date
            THEN 'expected_delivery_date' END,
        CASE WHEN i.actual_delivery_date IS DISTINCT FROM s.actual_delivery_date
            THEN 'actual_delivery_date' END,
        CASE WHEN i.status IS DISTINCT FROM s.status THEN 'status' END,
        CASE WHEN i.package_weight_kg IS DISTINCT FROM s.package_weight_kg
            THEN 'package_weight_kg' END,
        CASE WHEN i.shipping_cost IS DISTINCT FROM s.shipping_cost THEN 'shipping_cost' END,
        CASE WHEN i.destination_region IS DISTINCT FROM s.destination_region
            THEN 'destination_region' END
    ) AS differing
    FROM current i LEFT JOIN shipments s ON s.shipment_id = i.shipment_id
)
SELECT shipment_id, intake_id,
       CASE WHEN is_new THEN 'new' WHEN differing <> '' THEN 'changed'
            ELSE 'unchanged' END AS outcome,
       CASE WHEN outcome = 'changed' THEN differing END AS changed_columns
FROM compared
