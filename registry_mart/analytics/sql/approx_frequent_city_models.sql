-- uses: usable_registrations
SELECT state, city, manufacturer, model_name, count(*) AS registrations_estimate,
       sum(count(*)) OVER ()::BIGINT AS total_rows
FROM usable_registrations WHERE city IS NOT NULL
GROUP BY state, city, manufacturer, model_name
QUALIFY 1000 * registrations_estimate >= total_rows
