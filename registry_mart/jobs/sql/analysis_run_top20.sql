-- uses: state_distribution, city_distribution
SELECT report,
       row_number() OVER (PARTITION BY report ORDER BY count DESC, place NULLS LAST, ratio NULLS LAST)::INT AS rank_no,
       place, ratio, count
FROM (
    SELECT 'state' AS report, state AS place, ratio, count FROM state_distribution
    UNION ALL
    SELECT 'city', city, NULL, count FROM city_distribution
)
QUALIFY rank_no <= 20
