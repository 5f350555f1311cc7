-- uses: usable_registrations, variant_counts
WITH sides AS (
    SELECT manufacturer, model_name, model_year, coalesce(n, 0) AS registrations, coalesce(variants, 0) AS variants
    FROM (SELECT manufacturer, model_name, model_year, count(*) AS n FROM usable_registrations GROUP BY ALL)
    FULL JOIN variant_counts USING (manufacturer, model_name, model_year)
)
SELECT *,
       CASE WHEN variants = 0 THEN 'unlisted' WHEN registrations = 0 THEN 'unregistered'
            WHEN variants = 1 THEN 'single' ELSE 'multiple' END AS status,
       if(variants = 0, 0, registrations * (variants - 1)) AS extra_rows
FROM sides
