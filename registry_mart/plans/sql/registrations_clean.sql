-- uses: usable_registrations
SELECT county, state, model_year, manufacturer, model_name, electric_vehicle_type FROM usable_registrations
