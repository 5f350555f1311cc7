-- uses: usable_registrations
WITH records AS (
    SELECT DISTINCT record_id, manufacturer, model_name, model_year, coalesce(electric_vehicle_type, '') AS kind,
           electric_range::INT AS range_miles
    FROM usable_registrations
    WHERE regexp_full_match(electric_range, '[0-9]{1,9}') AND try_cast(electric_range AS INT) > 0
), medians AS (
    SELECT manufacturer, model_name, model_year, kind, count(*) AS peers,
           list(range_miles ORDER BY range_miles)[(count(*) + 1) // 2] AS median_miles
    FROM records GROUP BY ALL
)
SELECT record_id, manufacturer, model_name, model_year, range_miles, median_miles, peers
FROM records JOIN medians USING (manufacturer, model_name, model_year, kind)
WHERE peers >= 5 AND (range_miles > 2 * median_miles OR 2 * range_miles < median_miles)
