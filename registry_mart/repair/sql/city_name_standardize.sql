WITH spellings AS (
    SELECT state, city, count(*) AS registrations FROM registrations WHERE state <> '' AND city <> '' GROUP BY ALL
)
SELECT *, first_value(city) OVER (alike ORDER BY registrations DESC, city) AS standard_city,
       sum(registrations) OVER alike::BIGINT AS group_registrations
FROM spellings
WINDOW alike AS (PARTITION BY state, regexp_replace(trim(lower(city), ' '), ' +', ' ', 'g'))
