-- uses: usable_registrations, variant_counts
WITH lacking AS (
    SELECT manufacturer, model_name, model_year::INT AS model_year, count(*) AS registrations
    FROM usable_registrations ANTI JOIN variant_counts USING (manufacturer, model_name, model_year)
    WHERE regexp_full_match(model_year, '[0-9]{4}') GROUP BY ALL
), listed AS (
    SELECT manufacturer, model_name, model_year::INT AS catalog_year, variants
    FROM variant_counts WHERE regexp_full_match(model_year, '[0-9]{4}')
)
SELECT lacking.*, catalog_year, coalesce(variants, 0) AS variants
FROM lacking LEFT JOIN listed USING (manufacturer, model_name)
QUALIFY row_number() OVER (
    PARTITION BY manufacturer, model_name, model_year ORDER BY abs(catalog_year - model_year), catalog_year) = 1
