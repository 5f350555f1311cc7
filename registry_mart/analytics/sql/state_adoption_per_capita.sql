-- uses: usable_registrations, state_dimension
WITH fleets AS (SELECT state, count(DISTINCT vehicle_id) AS vehicles FROM usable_registrations GROUP BY ALL),
people AS (
    SELECT * FROM state_dimension WHERE population IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY population DESC) = 1
)
SELECT state, vehicles, 100 * vehicles / sum(vehicles) OVER () AS vehicle_pct, population, ratio,
       if(population > 0, 100000 * vehicles / population, NULL) AS per_100k,
       if(per_100k IS NULL, NULL, rank() OVER (ORDER BY per_100k DESC NULLS LAST))::INT AS rank_no
FROM fleets LEFT JOIN people USING (state)
