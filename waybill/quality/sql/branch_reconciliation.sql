WITH current AS (
    SELECT * FROM shipment_intake
    WHERE shipment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY intake_id DESC) = 1
), clean AS (
    SELECT * EXCLUDE (intake_id, loaded_at) FROM current
    WHERE customer_id IS NOT NULL AND warehouse_id IS NOT NULL
      AND package_weight_kg > 0 AND shipping_cost >= 0
), sides AS (
    SELECT * EXCLUDE (intake_id, loaded_at), false AS etl FROM shipment_intake
    UNION ALL SELECT *, true FROM clean
)
SELECT destination_region,
       count(*) FILTER (NOT etl) AS model_rows, count(*) FILTER (etl) AS etl_rows,
       coalesce(sum(shipping_cost) FILTER (NOT etl), 0)::DECIMAL(24, 2) AS model_cost,
       coalesce(sum(shipping_cost) FILTER (etl), 0)::DECIMAL(24, 2) AS etl_cost,
       count(*) FILTER (NOT etl AND actual_delivery_date > expected_delivery_date) AS model_late,
       count(*) FILTER (etl AND actual_delivery_date > expected_delivery_date) AS etl_late,
       model_rows = etl_rows AND model_cost = etl_cost AND model_late = etl_late AS agrees
FROM sides GROUP BY destination_region
