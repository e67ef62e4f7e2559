WITH RECURSIVE lanes AS (
    SELECT date_trunc('month', shipment_date)::DATE AS month_start, warehouse_id,
           destination_region, capacity, count(*) AS actual_shipments
    FROM shipments JOIN warehouses USING (warehouse_id)
    WHERE status <> 'Cancelled' AND capacity > 0 GROUP BY ALL
), targets AS (
    SELECT month_start, warehouse_id,
           sum(sum(actual_shipments)) OVER m * capacity / sum(capacity) OVER m AS target
    FROM lanes GROUP BY month_start, warehouse_id, capacity
    WINDOW m AS (PARTITION BY month_start)
), plans AS (
    -- Even steps scale the warehouses, odd steps the destinations.
    SELECT *, actual_shipments::DOUBLE AS plan, 0 AS step
    FROM lanes JOIN targets USING (month_start, warehouse_id)
    UNION ALL
    SELECT * EXCLUDE (plan, step),
           plan * CASE WHEN step % 2 = 0 THEN target / sum(plan) OVER w
                       ELSE sum(actual_shipments) OVER d / sum(plan) OVER d END,
           step + 1
    FROM plans WHERE step < 40
    WINDOW w AS (PARTITION BY month_start, warehouse_id),
           d AS (PARTITION BY month_start, destination_region)
)
SELECT month_start, warehouse_id, destination_region, actual_shipments, plan AS planned_shipments
FROM plans WHERE step = 40
