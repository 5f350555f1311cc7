-- uses: usable_registrations
WITH records AS (
    SELECT DISTINCT record_id, state, (registered_at AT TIME ZONE 'UTC')::DATE AS registered_on,
           received_at > registered_at + INTERVAL 168 HOUR AS late
    FROM usable_registrations WHERE registered_at IS NOT NULL
)
SELECT state, registered_on, count(*) FILTER (WHERE NOT late) AS on_time_records,
       count(*) FILTER (WHERE late) AS late_records
FROM records GROUP BY ALL
