-- uses: parsed_population
-- printf goes by the exact binary value, which DuckDB's rounding functions do not.
SELECT DISTINCT nullif(code, '') AS state, population,
       printf('%.1f', population / (SELECT nullif(sum(population), 0) FROM parsed_population) * 100)::DOUBLE AS ratio
FROM parsed_population LEFT JOIN state_codes USING (state_name)
