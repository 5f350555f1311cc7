-- uses: city_distribution
SELECT * FROM city_distribution
