WITH trips AS (
    SELECT carrier_id, actual_delivery_date IS NOT NULL AS arrived,
           (coalesce(actual_delivery_date, (SELECT max(shipment_date) FROM shipments))
               - shipment_date)::INT AS transit_days
    FROM shipments
    WHERE status <> 'Cancelled'
      AND (actual_delivery_date IS NOT NULL OR status NOT IN ('Delivered', 'Delayed'))
), days AS (
    SELECT carrier_id, transit_days, count(*) FILTER (arrived) AS arrivals,
           count(*) FILTER (NOT arrived) AS still_open,
           (SELECT count(*) FROM trips later
            WHERE later.carrier_id = t.carrier_id AND later.transit_days >= t.transit_days
           ) AS at_risk
    FROM trips t WHERE transit_days >= 0 GROUP BY carrier_id, transit_days
)
SELECT *, 1 - product(1 - arrivals / at_risk) OVER (PARTITION BY carrier_id ORDER BY transit_days)
    AS arrived_share
FROM days
