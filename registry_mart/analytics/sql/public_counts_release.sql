-- uses: usable_registrations
WITH RECURSIVE vehicles AS (
    SELECT state, county, city, manufacturer, model_name, model_year FROM usable_registrations
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY registered_at DESC NULLS LAST, record_id DESC) = 1
), levels AS (
    SELECT 1 AS detail_level, state, county, city, manufacturer, model_name, model_year, count(*) AS vehicles
    FROM vehicles GROUP BY ALL
    UNION ALL
    SELECT detail_level + 1, if(detail_level < 6, state, NULL), if(detail_level < 4, county, NULL),
           if(detail_level < 2, city, NULL), if(detail_level < 5, manufacturer, NULL),
           if(detail_level < 3, model_name, NULL), NULL, sum(vehicles)::BIGINT
    FROM levels WHERE vehicles < 10 AND detail_level < 7 GROUP BY ALL
)
SELECT * FROM levels WHERE vehicles >= 10 OR detail_level = 7
