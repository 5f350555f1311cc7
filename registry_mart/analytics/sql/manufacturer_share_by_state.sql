-- uses: usable_registrations
WITH shares AS (
    SELECT state, manufacturer, count(*) AS registrations,
           count(*) / sum(count(*)) OVER (PARTITION BY state) AS state_share,
           sum(count(*)) OVER (PARTITION BY manufacturer) / sum(count(*)) OVER () AS national_share
    FROM usable_registrations GROUP BY state, manufacturer
)
SELECT *, state_share / national_share AS location_quotient,
       sum(state_share * state_share) OVER (PARTITION BY state) AS state_concentration
FROM shares
