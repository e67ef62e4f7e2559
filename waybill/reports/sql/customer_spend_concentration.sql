WITH totals AS (
    SELECT customer_id, sum(shipping_cost)::DECIMAL(22, 2) AS total_shipping_cost
    FROM shipments WHERE package_weight_kg > 0 AND shipping_cost >= 0 GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS cost_rank,
       (sum(total_shipping_cost) OVER ranking)::DECIMAL(22, 2) AS cumulative_cost,
       (sum(total_shipping_cost) OVER ranking)::DOUBLE
           / nullif(sum(total_shipping_cost) OVER (), 0)::DOUBLE AS cumulative_share
FROM totals
WINDOW ranking AS (ORDER BY total_shipping_cost DESC, customer_id)
