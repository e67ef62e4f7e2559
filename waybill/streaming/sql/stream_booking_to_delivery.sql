WITH bookings AS (
    SELECT * FROM shipment_changes WHERE op = 'I'
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY change_id) = 1
), reports AS (
    SELECT * FROM shipment_changes WHERE op = 'U' AND actual_delivery_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY change_id) = 1
)
SELECT shipment_id, r.carrier_id, b.changed_at AS booked_at, r.changed_at AS reported_at,
       (r.actual_delivery_date - b.expected_delivery_date)::INT AS original_delay_days,
       (r.actual_delivery_date - r.expected_delivery_date)::INT AS final_delay_days
FROM bookings b JOIN reports r USING (shipment_id)
WHERE r.changed_at BETWEEN b.changed_at AND b.changed_at + INTERVAL 336 HOURS
