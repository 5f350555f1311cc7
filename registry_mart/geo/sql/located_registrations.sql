-- uses: named_registrations
WITH parts AS (
    SELECT *, regexp_extract(vehicle_location, '^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$',
                             ['lon', 'lat']) AS point
    FROM named_registrations
)
SELECT record_id, state, county, city, manufacturer,
       try_cast(point.lon AS DOUBLE) AS lon, try_cast(point.lat AS DOUBLE) AS lat,
       try_cast(point.lon AS DECIMAL(34, 30)) AS exact_lon, try_cast(point.lat AS DECIMAL(34, 30)) AS exact_lat
FROM parts
WHERE abs(lon) <= 180 AND abs(lat) <= 90
