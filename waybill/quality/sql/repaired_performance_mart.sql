WITH spellings (column_name, spelling, n) AS (
    SELECT 'status', status, count(*) FROM shipments GROUP BY ALL
    UNION ALL SELECT 'region', destination_region, count(*) FROM shipments GROUP BY ALL
), usual AS (
    SELECT *, first_value(spelling) OVER (
        PARTITION BY column_name, translate(trim(spelling, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        ORDER BY n DESC, spelling) AS usual_spelling
    FROM spellings
), respelt AS (
    SELECT shipments.* REPLACE (s.usual_spelling AS status, r.usual_spelling AS destination_region)
    FROM shipments
    JOIN usual s ON s.column_name = 'status' AND s.spelling = status
    JOIN usual r ON r.column_name = 'region' AND r.spelling = destination_region
), repaired AS (
    SELECT * FROM respelt
    QUALIFY shipment_id = min(shipment_id) OVER (
        PARTITION BY customer_id, warehouse_id, carrier_id, shipment_date, destination_region,
                     package_weight_kg, shipping_cost)
), tallies AS (
    SELECT destination_region,
           count(*) AS total_shipments,
           count(*) FILTER (status = 'Delivered') AS delivered_shipments,
           count(*) FILTER (actual_delivery_date > expected_delivery_date) AS delayed_shipments,
           count(*) FILTER (status = 'Cancelled') AS cancelled_shipments,
           sum((100 * shipping_cost)::BIGINT) AS cents,
           sum(actual_delivery_date - expected_delivery_date) AS days,
           nullif(count(actual_delivery_date), 0) AS arrivals
    FROM repaired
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
