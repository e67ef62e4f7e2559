WITH versions AS (
    SELECT DISTINCT * FROM shipment_changes UNION ALL BY NAME SELECT * FROM shipments
), steps AS (
    SELECT *, first_value(expected_delivery_date) OVER history AS first_promise,
           greatest(expected_delivery_date - lag(expected_delivery_date) OVER history, 0) AS rise
    FROM versions WHERE op IS DISTINCT FROM 'D'
    WINDOW history AS (PARTITION BY shipment_id ORDER BY change_id NULLS FIRST)
), totals AS (
    SELECT *, sum(sign(rise)) OVER own AS rises, sum(rise) OVER own AS days
    FROM steps WINDOW own AS (PARTITION BY shipment_id)
)
SELECT carrier_id, count(*) AS changed_shipments,
       count(*) FILTER (rises > 0) AS postponed_shipments,
       sum(rises)::BIGINT AS postponements,
       sum(days) / nullif(sum(rises), 0) AS avg_days_postponed,
       count(actual_delivery_date) AS arrivals,
       avg((actual_delivery_date <= first_promise)::INT) AS first_promise_on_time_rate,
       avg((actual_delivery_date <= expected_delivery_date)::INT) AS last_promise_on_time_rate
FROM totals
WHERE change_id IN (SELECT max(change_id) FROM shipment_changes GROUP BY shipment_id)
GROUP BY carrier_id
