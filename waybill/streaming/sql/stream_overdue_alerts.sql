WITH bookings AS (
    SELECT * FROM shipment_changes WHERE op = 'I'
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY change_id) = 1
), watched AS (
    SELECT *, (expected_delivery_date + 1)::TIMESTAMP AS deadline FROM bookings
)
SELECT shipment_id, customer_id, carrier_id, deadline
FROM watched
WHERE changed_at < deadline AND deadline <= (SELECT max(changed_at) FROM shipment_changes)
  AND NOT EXISTS (
      SELECT 1 FROM shipment_changes c
      WHERE c.shipment_id = watched.shipment_id AND c.changed_at < deadline
        AND (c.actual_delivery_date IS NOT NULL OR c.op = 'D' OR c.status = 'Cancelled'))
