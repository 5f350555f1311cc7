-- uses: ordered_events
WITH dated AS (SELECT *, date_trunc('month', effective_at AT TIME ZONE 'UTC') AS event_month FROM ordered_events),
calendar AS (
    SELECT unnest(generate_series(min(event_month) - INTERVAL 1 MONTH, max(event_month), INTERVAL 1 MONTH)) AS month_of
    FROM dated
), places AS (
    SELECT month_of, vehicle_id, state
    FROM calendar JOIN dated ON coalesce(event_month, '-infinity') <= month_of
    QUALIFY event_no = max(event_no) OVER (PARTITION BY month_of, vehicle_id) AND NOT removed
)
SELECT p.month_of::DATE AS month_start, p.state, count(*) AS vehicles, count(*) - count(stayed.vehicle_id) AS arrivals
FROM places p
LEFT JOIN places stayed ON stayed.vehicle_id = p.vehicle_id AND stayed.month_of = p.month_of - INTERVAL 1 MONTH
                       AND stayed.state IS NOT DISTINCT FROM p.state
WHERE p.month_of > (SELECT min(month_of) FROM calendar)
GROUP BY ALL
