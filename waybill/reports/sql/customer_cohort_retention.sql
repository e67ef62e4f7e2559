WITH dated AS (
    SELECT *, min(date_trunc('month', shipment_date)::DATE) OVER (PARTITION BY customer_id)
        AS cohort_month
    FROM shipments
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, shipment_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_customers,
       active_customers / cohort_customers AS retention,
       sum(shipping_cost)::DECIMAL(22, 2) AS total_shipping_cost
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_customers
