-- uses: located_registrations
-- Only a cell without a smaller neighbour can name a region, so the search starts from those.
WITH RECURSIVE dense AS (
    SELECT floor(100 * exact_lon)::INT AS cell_x, floor(100 * exact_lat)::INT AS cell_y, count(*) AS registrations
    FROM located_registrations GROUP BY 1, 2
    QUALIFY count(*) >= avg(count(*)) OVER ()
), links AS (
    SELECT [a.cell_x, a.cell_y] AS cell, [b.cell_x, b.cell_y] AS neighbour
    FROM (SELECT *, unnest(range(9)) AS side FROM dense) a
    JOIN dense b ON b.cell_x = a.cell_x + side // 3 - 1 AND b.cell_y = a.cell_y + side % 3 - 1
), reached(cell, origin) AS (
    SELECT cell, cell FROM links GROUP BY cell HAVING cell = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (cell)
), regions AS (SELECT cell, min(origin) AS region FROM reached GROUP BY ALL)
SELECT dense.*, region[1] AS region_x, region[2] AS region_y, count(*) OVER (PARTITION BY region) AS region_cells,
       sum(registrations) OVER (PARTITION BY region)::BIGINT AS region_registrations
FROM dense JOIN regions ON cell = [cell_x, cell_y]
