WITH waiting AS (
    SELECT *, (SELECT max(shipment_date) FROM shipments) - expected_delivery_date AS age
    FROM shipments WHERE actual_delivery_date IS NULL AND status <> 'Cancelled'
)
SELECT carrier_id, warehouse_id,
       CASE WHEN age > 30 THEN '31+' WHEN age > 7 THEN '8-30' ELSE '1-7' END AS age_band,
       count(*) AS overdue_shipments, count(DISTINCT customer_id) AS customers_waiting,
       sum(shipping_cost)::DECIMAL(22, 2) AS total_shipping_cost, max(age)::INT AS max_days_overdue
FROM waiting WHERE age > 0 GROUP BY ALL
