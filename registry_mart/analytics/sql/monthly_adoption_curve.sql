-- uses: usable_registrations
WITH monthly AS (
    SELECT state, date_trunc('month', registered_at AT TIME ZONE 'UTC')::DATE AS month_start, count(*) AS n
    FROM usable_registrations WHERE registered_at IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT state, unnest(generate_series(min(month_start), (SELECT max(month_start) FROM monthly),
                                         INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly GROUP BY state
), series AS (
    SELECT state, month_start, coalesce(n, 0) AS registrations
    FROM calendar LEFT JOIN monthly USING (state, month_start)
)
SELECT *, sum(registrations) OVER in_time::BIGINT AS cumulative,
       avg(registrations) OVER (in_time ROWS 2 PRECEDING) AS mean_3_months,
       registrations / nullif(lag(registrations, 12) OVER in_time, 0) - 1 AS year_growth
FROM series WINDOW in_time AS (PARTITION BY state ORDER BY month_start)
