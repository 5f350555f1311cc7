-- All registrations, with empty text as null and names in lower case.
SELECT record_id, vehicle_id, nullif(vin_prefix, '') AS vin_prefix, nullif(county, '') AS county,
       nullif(city, '') AS city, nullif(state, '') AS state, nullif(model_year, '') AS model_year,
       lower(nullif(make, '')) AS manufacturer, lower(nullif(model, '')) AS model_name,
       nullif(electric_vehicle_type, '') AS electric_vehicle_type, postal_code, electric_range, base_price,
       vehicle_location, electric_utility, registered_at, received_at
FROM registrations
