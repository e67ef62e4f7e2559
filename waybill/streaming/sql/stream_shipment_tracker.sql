SELECT shipment_id, change_id AS last_change_id, changed_at, carrier_id, status,
       expected_delivery_date, actual_delivery_date, op = 'D' AS is_deleted,
       count(*) OVER (PARTITION BY shipment_id) AS change_count
FROM (SELECT DISTINCT * FROM shipment_changes)
QUALIFY change_id = max(change_id) OVER (PARTITION BY shipment_id)
