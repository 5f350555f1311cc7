-- uses: usable_registrations, state_dimension, catalog_clean
-- The county-level wide rows, with the record that each comes from.
SELECT record_id, received_at, county, state, model_year, manufacturer, model_name, electric_vehicle_type,
       population, ratio, transmission_type, engine_type, engine_size, category, fuel,
       c.model_name IS NOT NULL AS catalog_matched
FROM usable_registrations
LEFT JOIN state_dimension USING (state)
LEFT JOIN catalog_clean c USING (manufacturer, model_name, model_year)
