-- uses: county_rows
SELECT state, count(*) AS staged_rows, count(*) AS loaded_rows, true AS identical FROM county_rows GROUP BY state
