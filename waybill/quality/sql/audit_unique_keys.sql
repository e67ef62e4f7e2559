WITH keys (table_name, column_name) AS (
    VALUES ('shipment_intake', 'shipment_id'), ('customer_intake', 'customer_id'),
           ('warehouses', 'warehouse_id'), ('carriers', 'carrier_id'), ('carriers', 'carrier_name')
), counts (column_name, value, n) AS (
    SELECT 'shipment_id', shipment_id, count(*) FROM shipment_intake GROUP BY ALL
    UNION ALL SELECT 'customer_id', customer_id, count(*) FROM customer_intake GROUP BY ALL
    UNION ALL SELECT 'warehouse_id', warehouse_id, count(*) FROM warehouses GROUP BY ALL
    UNION ALL SELECT 'carrier_id', carrier_id::VARCHAR, count(*) FROM carriers GROUP BY ALL
    UNION ALL SELECT 'carrier_name', carrier_name, count(*) FROM carriers GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       count(value) FILTER (n > 1) AS repeated_values,
       row_count - null_rows - count(value) AS surplus_rows,
       null_rows = 0 AND repeated_values = 0 AS passed
FROM keys LEFT JOIN counts USING (column_name)
GROUP BY table_name, column_name
