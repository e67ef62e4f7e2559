WITH versions AS (
    SELECT *, count(*) AS copies FROM shipment_intake GROUP BY ALL
), judged AS (
    SELECT intake_id, shipment_id, copies, CASE
        WHEN shipment_id IS NULL THEN 'null_shipment_id'
        WHEN intake_id < max(intake_id) OVER (PARTITION BY shipment_id) THEN 'superseded'
        WHEN customer_id IS NULL THEN 'null_customer_id'
        WHEN warehouse_id IS NULL THEN 'null_warehouse_id'
        WHEN package_weight_kg IS NULL OR package_weight_kg <= 0 THEN 'bad_weight'
        WHEN shipping_cost IS NULL OR shipping_cost < 0 THEN 'bad_cost'
        WHEN copies > 1 THEN 'repeated' END AS reason
    FROM versions
)
SELECT intake_id, shipment_id, reason, copies - (reason = 'repeated')::INT AS dropped_rows
FROM judged WHERE reason IS NOT NULL
