WITH tallies AS (
    SELECT destination_region, carrier_id, date_trunc('month', shipment_date)::DATE AS month_start,
           count(*) AS total_shipments,
           count(*) FILTER (status = 'Delivered') AS delivered_shipments,
           count(*) FILTER (actual_delivery_date > expected_delivery_date) AS delayed_shipments,
           count(*) FILTER (status = 'Cancelled') AS cancelled_shipments,
           sum(shipping_cost)::DECIMAL(22, 2) AS total_shipping_cost
    FROM shipments GROUP BY CUBE (destination_region, carrier_id, month_start)
)
SELECT *,
       ((20000 * delayed_shipments + delivered_shipments) // nullif(2 * delivered_shipments, 0)
           * 0.01)::DECIMAL(22, 2) AS delay_rate_pct
FROM tallies WHERE total_shipments > 0
