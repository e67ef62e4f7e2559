WITH spells AS (
    SELECT * FROM (SELECT DISTINCT * FROM shipment_changes WHERE op <> 'D')
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY shipment_id ORDER BY change_id)
), moves AS (
    SELECT carrier_id, lag(status) OVER history AS from_status, status AS to_status,
           (epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER history) / 3600000000 AS hours
    FROM spells
    WINDOW history AS (PARTITION BY shipment_id ORDER BY change_id)
)
SELECT carrier_id, from_status, to_status, count(*) AS transitions, avg(hours) AS avg_hours,
       max(hours) AS max_hours
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL
