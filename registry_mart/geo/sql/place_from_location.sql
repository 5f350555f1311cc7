-- uses: located_registrations
-- Ten kilometres are less than a tenth of a degree of latitude, so three such bands hold every donor.
WITH records AS (
    SELECT DISTINCT record_id, state, county, city, lon, lat, (state || county || city) IS NOT NULL AS is_complete
    FROM located_registrations WHERE lon <> 0 OR lat <> 0
), pairs AS (
    SELECT r.record_id, d.record_id AS donor_id, d.state, d.county, d.city,
           2 * 6371 * asin(least(1, sqrt(sin(radians(d.lat - r.lat) / 2) ^ 2
               + cos(radians(d.lat)) * cos(radians(r.lat)) * sin(radians(d.lon - r.lon) / 2) ^ 2))) AS km
    FROM (SELECT *, floor(10 * lat) + unnest([-1, 0, 1]) AS band FROM records WHERE NOT is_complete) r
    JOIN records d ON floor(10 * d.lat) = band AND d.is_complete
    WHERE coalesce(r.state = d.state, true) AND coalesce(r.county = d.county, true) AND coalesce(r.city = d.city, true)
), nearest AS (
    SELECT * FROM pairs WHERE km <= 10
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY round(km, 8), donor_id) <= 5
)
SELECT record_id, state, county, city, count(*)::INT AS support, (sum(count(*)) OVER record)::INT AS neighbours,
       min(min(km)) OVER record AS nearest_km
FROM nearest GROUP BY record_id, state, county, city
WINDOW record AS (PARTITION BY record_id)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY count(*) DESC, state, county, city) = 1
