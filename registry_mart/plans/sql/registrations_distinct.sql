-- uses: usable_registrations
SELECT DISTINCT vin_prefix, city, state, model_year, manufacturer, model_name, electric_vehicle_type
FROM usable_registrations
