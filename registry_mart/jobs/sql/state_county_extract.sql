-- uses: county_rows, state_dimension
SELECT state, county, count(*) AS count, count(*) FILTER (WHERE catalog_matched) AS matched_count
FROM county_rows
WHERE state IN (
    SELECT state FROM state_dimension WHERE state IS NOT NULL AND population IS NOT NULL
    GROUP BY state ORDER BY max(population) DESC, state LIMIT 3
)
GROUP BY ALL
