WITH grid AS (
    SELECT warehouse_id, capacity,
           unnest((SELECT list(DISTINCT shipment_date) FROM shipments)) AS load_date
    FROM warehouses
)
SELECT g.warehouse_id, load_date,
       count(shipment_id) FILTER (shipment_date = load_date) AS sent_shipments,
       count(shipment_id) FILTER (actual_delivery_date IS NULL OR actual_delivery_date > load_date)
           AS open_shipments,
       CASE WHEN capacity > 0 THEN open_shipments / capacity END AS utilization
FROM grid g
LEFT JOIN (FROM shipments WHERE status <> 'Cancelled') s
    ON s.warehouse_id = g.warehouse_id AND shipment_date <= load_date
GROUP BY g.warehouse_id, load_date, capacity
