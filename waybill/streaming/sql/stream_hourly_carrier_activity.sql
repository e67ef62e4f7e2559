SELECT date_trunc('hour', changed_at) AS hour_start, carrier_id, count(*) AS change_count,
       count(*) FILTER (op = 'I') AS bookings, count(*) FILTER (op = 'D') AS deletions,
       coalesce(sum(shipping_cost) FILTER (op = 'I'), 0)::DECIMAL(22, 2) AS booked_cost
FROM (SELECT DISTINCT * FROM shipment_changes)
WHERE received_at <= changed_at + INTERVAL 24 HOURS
GROUP BY ALL
