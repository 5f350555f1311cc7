-- uses: join_catalog, variant_counts
SELECT coalesce(nullif(concat_ws(',', if(grouping(state) = 0, 'state', NULL),
                                      if(grouping(category) = 0, 'category', NULL),
                                      if(grouping(fuel) = 0, 'fuel', NULL)), ''), 'all') AS grouped_by,
       state, category, fuel, count(*) AS entries, fsum(1 / coalesce(variants, 1)) AS registrations
FROM join_catalog LEFT JOIN variant_counts USING (manufacturer, model_name, model_year)
GROUP BY CUBE (state, category, fuel)
HAVING count(*) > 0
