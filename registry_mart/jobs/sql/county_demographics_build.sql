-- uses: demographics_all
SELECT * FROM demographics_all
