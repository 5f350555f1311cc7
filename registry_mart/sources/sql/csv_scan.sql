SELECT nullif(COLUMNS(*), '') AS "\0"
FROM (SELECT vin_prefix, county, city, state, model_year, make, model, electric_vehicle_type FROM registrations)
