WITH merged AS (
    SELECT * FROM shipments WHERE shipment_id NOT IN (SELECT shipment_id FROM shipment_changes)
    UNION ALL
    SELECT * EXCLUDE (change_id, op, changed_at, received_at) FROM shipment_changes
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY change_id DESC) = 1 AND op <> 'D'
), partitions AS (
    SELECT nullif(destination_region, '') AS destination_region,
           year(shipment_date)::INT AS shipment_year, month(shipment_date)::INT AS shipment_month,
           bool_or(shipment_id IN (SELECT shipment_id FROM shipment_changes)) AS touched,
           count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
           coalesce(sum(shipping_cost) FILTER (is_after), 0)::DECIMAL(22, 2) AS cost_after
    FROM (SELECT *, false AS is_after FROM shipments UNION ALL SELECT *, true FROM merged)
    GROUP BY 1, 2, 3
)
SELECT destination_region, shipment_year, shipment_month,
       CASE WHEN rows_before = 0 THEN 'created' WHEN rows_after = 0 THEN 'removed'
            WHEN touched THEN 'rewritten' ELSE 'kept' END AS action,
       rows_before, rows_after, cost_after
FROM partitions
