-- uses: located_registrations
WITH sites AS (
    SELECT state_name, try_cast(lon AS DOUBLE) AS site_lon, try_cast(lat AS DOUBLE) AS site_lat
    FROM state_population
    WHERE state_name <> '' AND regexp_full_match(lon || ' ' || lat, '-?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?')
      AND abs(site_lon) <= 180 AND abs(site_lat) <= 90
), distances AS (
    SELECT row_no, state, state_name,
           2 * 6371 * asin(least(1, sqrt(sin(radians(lat - site_lat) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(site_lat)) * sin(radians(lon - site_lon) / 2) ^ 2))) AS km
    FROM (SELECT *, row_number() OVER () AS row_no FROM located_registrations), sites
), nearest AS (
    SELECT row_no, state, arg_min(state_name, (km, state_name)) AS nearest_state_name, min(km) AS km
    FROM distances GROUP BY ALL
)
SELECT state, nearest_state_name, count(*) AS registrations, avg(km) AS mean_km, max(km) AS max_km
FROM nearest GROUP BY ALL
