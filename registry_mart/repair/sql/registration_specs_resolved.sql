-- uses: usable_registrations, catalog_clean
SELECT record_id, state, model_year, manufacturer, model_name, count(c.model_name) AS variants,
       if(count(DISTINCT transmission_type) = 1, min(transmission_type), NULL) AS transmission_type,
       if(count(DISTINCT engine_type) = 1, min(engine_type), NULL) AS engine_type,
       if(count(DISTINCT engine_size) = 1, min(engine_size), NULL) AS engine_size,
       if(count(DISTINCT category) = 1, min(category), NULL) AS category,
       if(count(DISTINCT fuel) = 1, min(fuel), NULL) AS fuel
FROM (SELECT DISTINCT * FROM usable_registrations)
LEFT JOIN catalog_clean c USING (manufacturer, model_name, model_year)
GROUP BY ALL
