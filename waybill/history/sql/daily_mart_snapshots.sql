WITH versions AS (
    SELECT * FROM shipment_changes UNION ALL BY NAME SELECT * FROM shipments
), states AS (
    SELECT * FROM (SELECT DISTINCT received_at::DATE AS refresh_date FROM shipment_changes)
    JOIN versions ON received_at IS NULL OR received_at::DATE <= refresh_date
    QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
        PARTITION BY refresh_date, shipment_id ORDER BY change_id DESC NULLS LAST)
), tallies AS (
    SELECT refresh_date, destination_region,
           count(*) AS total_shipments,
           count(*) FILTER (status = 'Delivered') AS delivered_shipments,
           count(*) FILTER (actual_delivery_date > expected_delivery_date) AS delayed_shipments,
           count(*) FILTER (status = 'Cancelled') AS cancelled_shipments,
           sum(shipping_cost)::DECIMAL(22, 2) AS total_shipping_cost
    FROM states GROUP BY ALL
)
SELECT *,
       ((20000 * delayed_shipments + delivered_shipments) // nullif(2 * delivered_shipments, 0)
           * 0.01)::DECIMAL(22, 2) AS delay_rate_pct
FROM tallies
