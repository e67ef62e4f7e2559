WITH as_text AS (
    SELECT date_trunc('month', loaded_at)::DATE AS load_month,
           COLUMNS(* EXCLUDE (intake_id, loaded_at))::VARCHAR
    FROM shipment_intake
), counts AS (
    SELECT load_month, column_name, value, count(*) AS n
    FROM as_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE load_month)))
    GROUP BY ALL
)
SELECT load_month, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       count(value) AS distinct_values,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows
FROM counts GROUP BY ALL
