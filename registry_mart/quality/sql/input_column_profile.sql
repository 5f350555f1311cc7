WITH cells AS (
    SELECT 'registrations' AS table_name, column_name, value FROM registrations UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, vehicle_id, registered_at, received_at))))
    UNION ALL
    SELECT 'vehicle_specs', column_name, value FROM vehicle_specs UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (spec_id, listed_at))))
    UNION ALL
    SELECT 'state_population', * FROM state_population UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'state_codes', * FROM state_codes UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency FROM cells
), text_columns AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE data_type = 'VARCHAR'
      AND table_name IN ('registrations', 'vehicle_specs', 'state_population', 'state_codes')
)
SELECT table_name, column_name, count(frequency) AS row_count, count(frequency) - count(value) AS null_count,
       count(*) FILTER (WHERE regexp_full_match(value, ' *')) AS blank_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length, first(value ORDER BY frequency DESC, value) AS top_value,
       coalesce(max(frequency), 0) AS top_count
FROM text_columns LEFT JOIN counted USING (table_name, column_name) GROUP BY ALL
