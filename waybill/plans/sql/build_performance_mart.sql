WITH tallies AS (
    SELECT destination_region,
           count(*) AS total_shipments,
           count(*) FILTER (status = 'Delivered') AS delivered_shipments,
           count(*) FILTER (actual_delivery_date > expected_delivery_date) AS delayed_shipments,
           count(*) FILTER (status = 'Cancelled') AS cancelled_shipments,
           sum((100 * shipping_cost)::BIGINT) AS cents,
           sum(actual_delivery_date - expected_delivery_date) AS days,
           nullif(count(actual_delivery_date), 0) AS arrivals
    FROM shipments
    GROUP BY ALL
)
-- Halves are rounded away from zero in whole numbers, as DuckDB divides decimals as doubles.
SELECT * EXCLUDE (cents, days, arrivals),
       (sign(cents) * ((2 * abs(cents) + total_shipments) // (2 * total_shipments))::BIGINT
           * 0.01)::DECIMAL(12, 2) AS avg_shipping_cost,
       (cents::DECIMAL(22, 0) * 0.01)::DECIMAL(22, 2) AS total_shipping_cost,
       (sign(days) * ((200 * abs(days) + arrivals) // (2 * arrivals))::BIGINT
           * 0.01)::DECIMAL(12, 2) AS avg_delivery_delay_days,
       ((20000 * delayed_shipments + delivered_shipments) // nullif(2 * delivered_shipments, 0)
           * 0.01)::DECIMAL(22, 2) AS delay_rate_pct
FROM tallies
ORDER BY destination_region
