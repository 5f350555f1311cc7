-- uses: located_registrations
WITH makes AS (
    SELECT floor(10 * exact_lon)::INT AS cell_x, floor(10 * exact_lat)::INT AS cell_y, manufacturer, count(*) AS n
    FROM located_registrations GROUP BY ALL
), cells AS (
    SELECT cell_x, cell_y, sum(n)::BIGINT AS registrations,
           first(manufacturer ORDER BY manufacturer IS NULL, n DESC, manufacturer) AS top_manufacturer
    FROM makes GROUP BY ALL
)
SELECT c.cell_x, c.cell_y, c.registrations, sum(near.registrations)::BIGINT AS neighbourhood, c.top_manufacturer
FROM cells c, range(-1, 2) x(dx), range(-1, 2) y(dy), cells near
WHERE near.cell_x = c.cell_x + dx AND near.cell_y = c.cell_y + dy
GROUP BY ALL
