-- uses: demographics_distinct
SELECT city, count(*) AS count FROM demographics_distinct GROUP BY ALL
