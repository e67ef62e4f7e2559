WITH winners AS (
    SELECT * FROM customer_intake
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY intake_id DESC) = 1
)
SELECT *, 'unchanged' AS action FROM customers ANTI JOIN winners USING (customer_id)
UNION ALL
SELECT * EXCLUDE (intake_id, loaded_at), 'inserted'
FROM winners ANTI JOIN customers USING (customer_id)
UNION ALL
SELECT customer_id, w.customer_name, w.email, w.city, w.region, c.created_at,
       CASE WHEN w.customer_name <> c.customer_name OR w.email IS DISTINCT FROM c.email
              OR w.city IS DISTINCT FROM c.city OR w.region IS DISTINCT FROM c.region
            THEN 'updated' ELSE 'unchanged' END
FROM winners w JOIN customers c USING (customer_id)
