SELECT carrier_id,
       list_max([b FOR b IN [0, 1, 5, 10, 25, 50] IF b <= package_weight_kg]) AS band_from_kg,
       count(*) AS shipment_count, sum(package_weight_kg)::DECIMAL(20, 2) AS total_weight_kg,
       sum(shipping_cost)::DECIMAL(22, 2) AS total_shipping_cost,
       total_shipping_cost::DOUBLE / shipment_count AS avg_shipping_cost,
       total_shipping_cost::DOUBLE / total_weight_kg::DOUBLE AS cost_per_kg
FROM shipments
WHERE package_weight_kg > 0 AND shipping_cost >= 0
GROUP BY 1, 2
