-- uses: parsed_population
WITH codes AS (SELECT nullif(state_name, '') AS state_name, code FROM state_codes WHERE code <> '')
SELECT issue, subject, count(*) AS row_count
FROM (
    SELECT 'no_code' AS issue, state_name AS subject FROM parsed_population ANTI JOIN codes USING (state_name)
    UNION ALL
    SELECT 'bad_population', state_name FROM parsed_population WHERE population IS NULL
    UNION ALL
    SELECT 'repeated_name', state_name FROM parsed_population
    QUALIFY count(state_name) OVER (PARTITION BY state_name) > 1
    UNION ALL
    SELECT 'no_population', code FROM codes ANTI JOIN parsed_population USING (state_name)
    UNION ALL
    SELECT 'repeated_code', code FROM codes QUALIFY count(*) OVER (PARTITION BY code) > 1
    UNION ALL
    SELECT 'unknown_state', state FROM registrations ANTI JOIN codes ON state = code WHERE state <> ''
)
GROUP BY ALL
