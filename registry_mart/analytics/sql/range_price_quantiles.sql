-- uses: usable_registrations
WITH amounts AS (
    SELECT measure, model_year, electric_vehicle_type,
           CASE WHEN regexp_full_match(written, '[0-9]{1,9}') THEN nullif(written::INT, 0) END AS amount
    FROM usable_registrations UNPIVOT INCLUDE NULLS (written FOR measure IN (electric_range, base_price))
), sorted AS (
    SELECT measure, model_year, electric_vehicle_type, count(amount) AS n, count(*) AS all_rows,
           list(amount ORDER BY amount NULLS LAST) AS ascending, avg(amount) AS mean_value
    FROM amounts GROUP BY ALL
)
SELECT measure, model_year, electric_vehicle_type, n AS known_rows, all_rows - n AS unknown_rows,
       ascending[(n + 9) // 10] AS p10, ascending[(n + 1) // 2] AS p50, ascending[(9 * n + 9) // 10] AS p90, mean_value
FROM sorted
