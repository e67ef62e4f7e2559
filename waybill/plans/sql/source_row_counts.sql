SELECT 'shipments' AS table_name, count(*) AS row_count FROM shipments
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'warehouses', count(*) FROM warehouses
UNION ALL SELECT 'carriers', count(*) FROM carriers
