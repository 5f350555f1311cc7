-- uses: usable_registrations
SELECT state, county,
       row_number() OVER (PARTITION BY state, county ORDER BY count(*) DESC, manufacturer, model_name)::INT AS rank_no,
       manufacturer, model_name, count(*) AS registrations,
       count(*) / sum(count(*)) OVER (PARTITION BY state, county) AS share
FROM usable_registrations
GROUP BY state, county, manufacturer, model_name
QUALIFY rank_no <= 3
