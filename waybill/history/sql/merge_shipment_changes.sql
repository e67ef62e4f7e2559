WITH merged AS (
    SELECT * FROM shipments WHERE shipment_id NOT IN (SELECT shipment_id FROM shipment_changes)
    UNION ALL
    SELECT * EXCLUDE (change_id, op, changed_at, received_at) FROM shipment_changes
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY change_id DESC) = 1 AND op <> 'D'
)
SELECT * FROM merged
