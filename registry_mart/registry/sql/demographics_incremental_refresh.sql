-- uses: registry_upsert, state_dimension, catalog_clean
SELECT *, c.model_name IS NOT NULL AS catalog_matched
FROM (
    SELECT vehicle_id, county, state, model_year, lower(make) AS manufacturer, lower(model) AS model_name,
           electric_vehicle_type
    FROM registry_upsert WHERE state || model_year || make || model IS NOT NULL
)
LEFT JOIN state_dimension USING (state)
LEFT JOIN catalog_clean c USING (manufacturer, model_name, model_year)
