-- uses: registrations_clean, catalog_clean
SELECT *, c.model_name IS NOT NULL AS catalog_matched
FROM registrations_clean LEFT JOIN catalog_clean c USING (manufacturer, model_name, model_year)
