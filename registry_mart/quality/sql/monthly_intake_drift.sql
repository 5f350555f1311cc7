WITH cells AS (
    SELECT date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE AS month_start, column_name,
           nullif(cell, '') AS value, count(*) AS n
    FROM registrations UNPIVOT INCLUDE NULLS (cell FOR column_name IN (state, make, model_year, electric_vehicle_type))
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY month_start, column_name) AS share,
           min(month_start) OVER (PARTITION BY column_name, value) AS first_month
    FROM cells
), differences AS (
    SELECT month_start, column_name, value, abs(sum(share)) AS difference, min(share) < 0 AS had_rows_before
    FROM (
        SELECT month_start, column_name, value, share FROM shares
        UNION ALL
        SELECT (month_start + INTERVAL 1 MONTH)::DATE, column_name, value, -share FROM shares
    )
    GROUP BY ALL
), distances AS (
    SELECT month_start, column_name, if(bool_or(had_rows_before), sum(difference) / 2, NULL) AS distance
    FROM differences GROUP BY ALL
)
SELECT month_start, column_name, sum(n)::BIGINT AS row_count, sum(if(value IS NULL, share, 0)) AS null_share,
       count(value) FILTER (WHERE first_month = month_start) AS new_values, distance
FROM shares JOIN distances USING (month_start, column_name)
GROUP BY ALL
