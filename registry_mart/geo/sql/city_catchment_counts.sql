-- uses: located_registrations
-- Ten kilometres are less than a tenth of a degree of latitude, so three such bands hold every match.
WITH centres AS (
    SELECT state, city, count(*) AS registrations, list(lon ORDER BY lon)[(count(*) + 1) // 2] AS centre_lon,
           list(lat ORDER BY lat)[(count(*) + 1) // 2] AS centre_lat
    FROM located_registrations WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY ALL
), near AS (
    SELECT c.state, c.city, count(*) AS n, count(*) FILTER (WHERE p.state = c.state AND p.city = c.city) AS own
    FROM (SELECT *, floor(10 * centre_lat) + unnest([-1, 0, 1]) AS band FROM centres) c
    JOIN located_registrations p ON floor(10 * lat) = band
    WHERE sin(radians(lat - centre_lat) / 2) ^ 2
          + cos(radians(lat)) * cos(radians(centre_lat)) * sin(radians(lon - centre_lon) / 2) ^ 2 <= sin(5 / 6371) ^ 2
    GROUP BY ALL
)
SELECT centres.*, coalesce(n, 0) AS nearby, coalesce(own, 0) AS nearby_own
FROM centres LEFT JOIN near USING (state, city)
