WITH lanes AS (
    SELECT carrier_id, warehouse_id, destination_region, count(*) AS arrivals,
           list_sort(list((actual_delivery_date - shipment_date)::INT)) AS days
    FROM shipments WHERE actual_delivery_date >= shipment_date GROUP BY ALL
)
SELECT * EXCLUDE days, days[(50 * arrivals + 99) // 100] AS p50_days,
       days[(90 * arrivals + 99) // 100] AS p90_days,
       days[(99 * arrivals + 99) // 100] AS p99_days, days[arrivals] AS max_days
FROM lanes
