SELECT shipment_id, carrier_id, date_trunc('month', shipment_date)::DATE AS month_start,
       shipping_cost, count(*) OVER stratum AS stratum_rows,
       (count(*) OVER stratum + 99) // 100 AS sample_rows
FROM shipments
WINDOW stratum AS (PARTITION BY carrier_id, date_trunc('month', shipment_date))
QUALIFY row_number() OVER (stratum ORDER BY sha256(shipment_id)) <= sample_rows
