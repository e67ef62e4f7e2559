WITH counting AS (
    SELECT * FROM customer_intake
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, loaded_at ORDER BY intake_id DESC) = 1
), moves AS (
    SELECT * FROM counting
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY loaded_at)
    QUALIFY row_number() OVER timeline = 1 OR city IS DISTINCT FROM lag(city) OVER timeline
         OR region IS DISTINCT FROM lag(region) OVER timeline
)
SELECT customer_id, (row_number() OVER timeline)::INT AS period_no, city, region,
       loaded_at AS valid_from, lead(loaded_at) OVER timeline AS valid_to
FROM moves
WINDOW timeline AS (PARTITION BY customer_id ORDER BY loaded_at)
