-- uses: ordered_events
WITH turns AS (
    SELECT e.*, lead(e.effective_at) OVER in_order AS valid_to, lead(e.event_no) OVER in_order IS NULL AS is_current
    FROM ordered_events e LEFT JOIN ordered_events p ON p.vehicle_id = e.vehicle_id AND p.event_no = e.event_no - 1
    WHERE e.removed OR p.removed IS NOT FALSE OR e.state IS DISTINCT FROM p.state
       OR e.county IS DISTINCT FROM p.county OR e.city IS DISTINCT FROM p.city
    WINDOW in_order AS (PARTITION BY e.vehicle_id ORDER BY e.event_no)
)
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_no)::INT AS version_no,
       state, county, city, effective_at AS valid_from, valid_to, is_current
FROM turns WHERE NOT removed
