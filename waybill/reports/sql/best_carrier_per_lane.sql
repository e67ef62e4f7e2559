WITH candidates AS (
    SELECT warehouse_id, destination_region, service_level, carrier_id, count(*) AS arrivals,
           avg((actual_delivery_date <= expected_delivery_date)::INT) AS on_time_rate,
           sum(shipping_cost)::DOUBLE / sum(package_weight_kg)::DOUBLE AS cost_per_kg
    FROM shipments JOIN carriers USING (carrier_id)
    WHERE actual_delivery_date IS NOT NULL AND package_weight_kg > 0 AND shipping_cost >= 0
    GROUP BY ALL HAVING arrivals >= 10
)
SELECT *, count(*) OVER rivals AS carriers_compared
FROM candidates
WINDOW rivals AS (PARTITION BY warehouse_id, destination_region, service_level)
QUALIFY row_number() OVER (rivals ORDER BY on_time_rate DESC, arrivals DESC, carrier_id) = 1
