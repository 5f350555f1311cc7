-- uses: ordered_events
WITH flows AS (
    SELECT a.state AS from_state, b.state AS to_state, count(*) AS moves, count(DISTINCT a.vehicle_id) AS vehicles
    FROM ordered_events a JOIN ordered_events b ON b.vehicle_id = a.vehicle_id AND b.event_no = a.event_no + 1
    WHERE NOT a.removed AND NOT b.removed AND a.state <> b.state
    GROUP BY ALL
)
SELECT f.*, f.moves - coalesce(back.moves, 0) AS net_moves,
       f.moves / sum(f.moves) OVER (PARTITION BY f.from_state) AS outflow_share
FROM flows f LEFT JOIN flows back ON back.from_state = f.to_state AND back.to_state = f.from_state
