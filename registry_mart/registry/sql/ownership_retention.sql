-- uses: ordered_events
WITH turns AS (
    SELECT *, lead(effective_at) OVER (PARTITION BY vehicle_id ORDER BY event_no) AS ended_at
    FROM ordered_events WHERE effective_at IS NOT NULL AND (feed = 0 OR removed)
), ownerships AS (
    SELECT lower(make) AS manufacturer, ended_at,
           ((epoch_us(coalesce(ended_at, (SELECT max(effective_at) FROM ordered_events))) - epoch_us(effective_at))
            // (90 * 86400000000) + 1)::INT AS period_no
    FROM turns WHERE feed = 0 AND make IS NOT NULL
), periods AS (
    SELECT manufacturer, period_no, count(ended_at) AS ended,
           sum(count(*)) OVER (PARTITION BY manufacturer ORDER BY period_no DESC)::BIGINT AS owners
    FROM ownerships GROUP BY manufacturer, period_no
)
SELECT manufacturer, period_no, owners, ended,
       product(1 - ended / owners) OVER (PARTITION BY manufacturer ORDER BY period_no) AS retained_share
FROM periods
