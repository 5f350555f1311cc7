-- uses: ordered_events
SELECT * EXCLUDE (feed, removed, received_at, event_no)
FROM ordered_events
QUALIFY event_no = max(event_no) OVER (PARTITION BY vehicle_id) AND NOT removed
