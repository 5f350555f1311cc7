-- Each vehicle's distinct events, numbered in the order they took effect.
WITH events AS (
    SELECT vehicle_id, registered_at AS effective_at, 0 AS feed, record_id AS event_id, false AS removed, received_at,
           vin_prefix, county, city, state, model_year, make, model, electric_vehicle_type
    FROM registrations
    UNION
    SELECT vehicle_id, changed_at, 1, update_id, change_kind = 'remove', received_at,
           vin_prefix, county, city, state, model_year, make, model, electric_vehicle_type
    FROM registration_updates
)
SELECT vehicle_id, nullif(vin_prefix, '') AS vin_prefix, nullif(county, '') AS county, nullif(city, '') AS city,
       nullif(state, '') AS state, nullif(model_year, '') AS model_year, nullif(make, '') AS make,
       nullif(model, '') AS model, nullif(electric_vehicle_type, '') AS electric_vehicle_type, effective_at,
       feed, removed, received_at,
       row_number() OVER (PARTITION BY vehicle_id ORDER BY effective_at NULLS FIRST, feed, event_id) AS event_no
FROM events
