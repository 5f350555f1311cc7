-- uses: demographics_distinct
SELECT * FROM demographics_distinct
