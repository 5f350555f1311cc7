-- uses: county_rows
WITH received AS (
    SELECT date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE AS month_start, count(*) AS rows_read,
           count(*) FILTER (WHERE state <> '' AND model_year <> '' AND make <> '' AND model <> '') AS kept
    FROM registrations GROUP BY ALL
), loaded AS (
    SELECT date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE AS month_start, count(*) AS wide_rows
    FROM county_rows GROUP BY ALL
)
SELECT month_start, rows_read, rows_read - kept AS rows_rejected, coalesce(wide_rows, 0) AS rows_loaded
FROM received LEFT JOIN loaded USING (month_start)
