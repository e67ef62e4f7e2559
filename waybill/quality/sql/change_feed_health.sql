WITH changes AS (
    SELECT shipment_id, change_id, received_at, count(*) AS copies,
           epoch_us(received_at) - epoch_us(changed_at) AS lag
    FROM shipment_changes GROUP BY ALL
)
SELECT received_at::DATE AS received_date, count(*) AS change_count,
       sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (lag > 24 * 3600000000) AS late_changes,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM changes newer
           WHERE newer.shipment_id = c.shipment_id AND newer.change_id > c.change_id
             AND newer.received_at < c.received_at)) AS overtaken_changes,
       avg(lag) / 3600000000 AS avg_lag_hours, max(lag) / 3600000000 AS max_lag_hours
FROM changes c GROUP BY 1
