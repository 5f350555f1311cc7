SELECT lower(model) AS model_name, model_year, lower(manufacturer) AS manufacturer,
       nullif(transmission_type, '') AS transmission_type, nullif(engine_type, '') AS engine_type,
       nullif(engine_size, '') AS engine_size, nullif(category, '') AS category, nullif(fuel, '') AS fuel, listed_at
FROM vehicle_specs
WHERE model <> '' AND model_year <> '' AND manufacturer <> ''
