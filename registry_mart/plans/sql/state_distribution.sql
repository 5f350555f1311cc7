-- uses: demographics_distinct
SELECT state, ratio, count(*) AS count FROM demographics_distinct GROUP BY ALL
