-- uses: county_rows
SELECT count(*) AS row_count,
       count(*) - count(state) AS null_state, count(*) - count(model_name) AS null_model_name,
       count(*) - count(model_year) AS null_model_year, count(*) - count(manufacturer) AS null_manufacturer,
       count(*) - count(population) AS null_population, count(*) - count(ratio) AS null_ratio,
       count(*) - count(state || model_name || model_year || manufacturer || population || ratio) AS bad_rows
FROM county_rows
