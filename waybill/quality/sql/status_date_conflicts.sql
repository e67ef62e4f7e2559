WITH conflicts AS (
    SELECT shipment_id, unnest([
        CASE WHEN status IN ('Delivered', 'Delayed') AND actual_delivery_date IS NULL
            THEN 'arrival_missing' END,
        CASE WHEN status IN ('In Transit', 'Cancelled') AND actual_delivery_date IS NOT NULL
            THEN 'arrival_unexpected' END,
        CASE WHEN status = 'Delayed' AND actual_delivery_date <= expected_delivery_date
            THEN 'delayed_but_on_time' END,
        CASE WHEN actual_delivery_date < shipment_date THEN 'arrived_before_sent' END,
        CASE WHEN expected_delivery_date < shipment_date THEN 'expected_before_sent' END,
        CASE WHEN status NOT IN ('Delivered', 'Delayed', 'In Transit', 'Cancelled')
            THEN 'unknown_status' END
    ]) AS conflict, carrier_id, status
    FROM shipments
)
SELECT * FROM conflicts WHERE conflict IS NOT NULL
