SELECT state, county, count(*) AS count FROM registrations GROUP BY ALL
