SELECT nullif(state_name, '') AS state_name,
       CASE WHEN regexp_full_match(popestimate2019, ' *[+-]?[0-9]+ *')
            THEN try_cast(popestimate2019 AS BIGINT) END AS population
FROM state_population
