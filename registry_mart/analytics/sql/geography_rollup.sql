-- uses: usable_registrations
SELECT 'city' AS geo_level, state, county, city, count(*) AS registrations, count(DISTINCT vehicle_id) AS vehicles,
       count(*) / sum(count(*)) OVER (PARTITION BY state, county) AS share_of_parent
FROM usable_registrations GROUP BY state, county, city
UNION ALL
SELECT 'county', state, county, NULL, count(*), count(DISTINCT vehicle_id),
       count(*) / sum(count(*)) OVER (PARTITION BY state)
FROM usable_registrations GROUP BY state, county
UNION ALL
SELECT 'state', state, NULL, NULL, count(*), count(DISTINCT vehicle_id), count(*) / sum(count(*)) OVER ()
FROM usable_registrations GROUP BY state
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), count(DISTINCT vehicle_id), NULL
FROM usable_registrations HAVING count(*) > 0
