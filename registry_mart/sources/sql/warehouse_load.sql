-- uses: county_rows
SELECT state, model_name, electric_vehicle_type, model_year, manufacturer, population, ratio,
       transmission_type, engine_type, engine_size, category, fuel
FROM county_rows
