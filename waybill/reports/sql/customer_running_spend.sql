SELECT shipment_id, customer_id, shipment_date,
       (sum(shipping_cost) OVER history)::DECIMAL(22, 2) AS running_cost,
       count(*) OVER recent AS shipments_30d,
       (sum(shipping_cost) OVER recent)::DECIMAL(22, 2) AS cost_30d
FROM shipments
WINDOW history AS (PARTITION BY customer_id ORDER BY shipment_date, shipment_id),
       recent AS (PARTITION BY customer_id ORDER BY shipment_date
                  RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
