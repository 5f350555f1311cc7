-- uses: registrations_distinct, state_dimension, catalog_clean
SELECT DISTINCT *
FROM registrations_distinct
LEFT JOIN state_dimension USING (state)
LEFT JOIN catalog_clean USING (manufacturer, model_name, model_year)
