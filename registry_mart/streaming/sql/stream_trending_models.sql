-- uses: usable_registrations
WITH periods AS (
    SELECT date_trunc('week', registered_at AT TIME ZONE 'UTC')::DATE - unnest([0, 7, 14, 21]) AS period_start,
           manufacturer, model_name
    FROM usable_registrations WHERE registered_at IS NOT NULL
)
SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, manufacturer, model_name)::INT AS rank_no,
       manufacturer, model_name, count(*) AS registrations,
       count(*) / sum(count(*)) OVER (PARTITION BY period_start) AS share
FROM periods
GROUP BY period_start, manufacturer, model_name
QUALIFY rank_no <= 5
