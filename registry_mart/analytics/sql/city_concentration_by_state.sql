-- uses: usable_registrations
WITH sizes AS (SELECT state, city, count(*) AS size FROM usable_registrations WHERE city IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER descending AS place, sum(size) OVER descending AS so_far,
           sum(size) OVER (PARTITION BY state) AS total
    FROM sizes WINDOW descending AS (PARTITION BY state ORDER BY size DESC, city)
), differences AS (
    SELECT state, sum(abs(a.size - b.size)) AS difference FROM sizes a JOIN sizes b USING (state) GROUP BY ALL
)
SELECT state, count(*) AS cities, sum(size)::BIGINT AS registrations, arg_min(city, place) AS top_city,
       max(size) / sum(size) AS top_share, min(place) FILTER (WHERE 5 * so_far >= 4 * total) AS cities_for_80_pct,
       max(difference) / (2 * count(*) * sum(size)) AS gini
FROM ranked JOIN differences USING (state) GROUP BY ALL
