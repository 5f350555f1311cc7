-- uses: catalog_clean
SELECT manufacturer, model_name, model_year, count(*) AS variants FROM catalog_clean GROUP BY ALL
