-- uses: catalog_listings, join_state_stats
WITH variants AS (
    SELECT manufacturer, model_name, model_year,
           count(DISTINCT (transmission_type, engine_type, engine_size, category, fuel))
               FILTER (WHERE listed_at IS NULL OR listed_at < TIMESTAMPTZ '2020-07-01 00:00:00+00') AS variants_before,
           count(DISTINCT (transmission_type, engine_type, engine_size, category, fuel)) AS variants_after
    FROM catalog_listings GROUP BY ALL
)
SELECT manufacturer, model_name, model_year, variants_before, variants_after,
       sum(greatest(variants_before, 1))::BIGINT AS rows_before, sum(variants_after)::BIGINT AS rows_after
FROM variants JOIN join_state_stats USING (manufacturer, model_name, model_year)
WHERE variants_after > variants_before
GROUP BY ALL
