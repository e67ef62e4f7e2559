WITH RECURSIVE folded (customer_id, email, name, city) AS (
    SELECT customer_id, nullif(translate(trim(COLUMNS(* EXCLUDE customer_id), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
    FROM (SELECT customer_id, email, customer_name, city FROM customers)
), sharing AS (
    SELECT list(customer_id) AS ids FROM folded WHERE email IS NOT NULL GROUP BY email
    UNION ALL
    SELECT list(customer_id) FROM folded WHERE name IS NOT NULL AND city IS NOT NULL
    GROUP BY name, city
), links AS (
    SELECT a, unnest(ids) AS b FROM (SELECT unnest(ids) AS a, ids FROM sharing WHERE len(ids) <= 20)
), reachable AS (
    SELECT customer_id, customer_id AS other FROM customers
    UNION SELECT customer_id, b FROM reachable JOIN links ON a = other
), clusters AS (
    SELECT customer_id, min(other) AS cluster_id FROM reachable GROUP BY ALL
)
SELECT customer_id, cluster_id, count(*) OVER cluster AS cluster_accounts,
       coalesce(sum(n) OVER cluster, 0)::BIGINT AS cluster_shipments
FROM clusters
LEFT JOIN (SELECT customer_id, count(*) AS n FROM shipments GROUP BY ALL) USING (customer_id)
WINDOW cluster AS (PARTITION BY cluster_id)
