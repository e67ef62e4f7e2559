SELECT shipment_id, s.customer_id, shipment_date, intake_id, city AS customer_city,
       region AS customer_region
FROM shipments s
LEFT JOIN customer_intake v ON v.customer_id = s.customer_id AND loaded_at::DATE <= shipment_date
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY loaded_at DESC, intake_id DESC) = 1
