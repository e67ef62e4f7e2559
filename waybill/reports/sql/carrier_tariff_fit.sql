WITH hundredths AS (
    SELECT carrier_id, (100 * package_weight_kg)::HUGEINT AS x, (100 * shipping_cost)::HUGEINT AS y
    FROM shipments WHERE package_weight_kg > 0 AND shipping_cost >= 0
), sums AS (
    SELECT carrier_id, count(*) AS n, sum(x) AS sx, sum(y) AS sy,
           nullif(n * sum(x * x) - sx * sx, 0)::DOUBLE AS xx,
           nullif(n * sum(y * y) - sy * sy, 0)::DOUBLE AS yy,
           (n * sum(x * y) - sx * sy)::DOUBLE AS xy
    FROM hundredths GROUP BY carrier_id
)
SELECT carrier_id, n AS shipment_count, (sy - xy / xx * sx) / n / 100 AS base_fee,
       xy / xx AS fee_per_kg, xy * xy / (xx * yy) AS r_squared
FROM sums
