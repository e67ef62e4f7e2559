WITH main_carriers AS (
    SELECT customer_id, carrier_id AS main_carrier_id
    FROM shipments GROUP BY customer_id, carrier_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, carrier_id) = 1
)
SELECT customer_id, count(shipment_id) AS shipment_count,
       coalesce(sum(shipping_cost), 0)::DECIMAL(22, 2) AS total_shipping_cost,
       min(shipment_date) AS first_shipment_date, max(shipment_date) AS last_shipment_date,
       CASE WHEN shipment_count > 1
            THEN (last_shipment_date - first_shipment_date) / (shipment_count - 1)
       END AS avg_gap_days,
       avg((actual_delivery_date <= expected_delivery_date)::INT) AS on_time_rate, main_carrier_id
FROM customers LEFT JOIN shipments USING (customer_id) LEFT JOIN main_carriers USING (customer_id)
GROUP BY customer_id, main_carrier_id
