SELECT destination_region,
       row_number() OVER (
           PARTITION BY destination_region ORDER BY sum(shipping_cost) DESC, customer_id
       )::INT AS cost_rank,
       customer_id, customer_name, count(*) AS shipment_count,
       sum(shipping_cost)::DECIMAL(22, 2) AS total_shipping_cost,
       count(*) FILTER (actual_delivery_date > expected_delivery_date) AS delayed_shipments
FROM shipments LEFT JOIN customers USING (customer_id)
GROUP BY destination_region, customer_id, customer_name
QUALIFY cost_rank <= 10
