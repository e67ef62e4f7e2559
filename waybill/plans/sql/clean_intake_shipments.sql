WITH current AS (
    SELECT * FROM shipment_intake
    WHERE shipment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY intake_id DESC) = 1
), clean AS (
    SELECT * EXCLUDE (intake_id, loaded_at) FROM current
    WHERE customer_id IS NOT NULL AND warehouse_id IS NOT NULL
      AND package_weight_kg > 0 AND shipping_cost >= 0
)
SELECT * FROM clean
