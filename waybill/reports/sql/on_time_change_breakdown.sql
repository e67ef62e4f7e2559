WITH arrivals AS (
    SELECT date_trunc('month', shipment_date)::DATE AS month_start, carrier_id,
           (actual_delivery_date <= expected_delivery_date)::INT AS on_time
    FROM shipments WHERE actual_delivery_date IS NOT NULL
), months AS (
    SELECT month_start, count(*) AS n, avg(on_time) AS rate FROM arrivals GROUP BY ALL
), pairs AS (
    SELECT m.month_start, (m.rate + p.rate) / 2 AS overall
    FROM months m JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
), this_month AS (
    SELECT month_start, carrier_id, count(*) / n AS new_share, avg(on_time) AS new_rate
    FROM arrivals JOIN months USING (month_start) GROUP BY month_start, carrier_id, n
), last_month (month_start, carrier_id, old_share, old_rate) AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM this_month
)
SELECT month_start, carrier_id, coalesce(old_share, 0) AS previous_share,
       coalesce(new_share, 0) AS share, old_rate AS previous_on_time_rate, new_rate AS on_time_rate,
       coalesce((new_rate - old_rate) * (old_share + new_share) / 2, 0) AS rate_effect,
       (share - previous_share)
           * (coalesce((old_rate + new_rate) / 2, old_rate, new_rate) - overall) AS mix_effect
FROM this_month FULL JOIN last_month USING (month_start, carrier_id)
JOIN pairs USING (month_start)
