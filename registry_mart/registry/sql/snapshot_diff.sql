-- uses: ordered_events
WITH earlier AS (
    SELECT * FROM ordered_events WHERE received_at < TIMESTAMPTZ '2020-12-01 00:00:00+00'
    QUALIFY event_no = max(event_no) OVER (PARTITION BY vehicle_id) AND NOT removed
), later AS (
    SELECT * FROM ordered_events WHERE received_at < TIMESTAMPTZ '2021-01-01 00:00:00+00'
    QUALIFY event_no = max(event_no) OVER (PARTITION BY vehicle_id) AND NOT removed
)
SELECT vehicle_id,
       CASE WHEN o.event_no IS NULL THEN 'added' WHEN n.event_no IS NULL THEN 'removed'
            ELSE 'changed' END AS difference,
       CASE WHEN difference = 'changed' THEN concat_ws(',',
           if(o.vin_prefix IS DISTINCT FROM n.vin_prefix, 'vin_prefix', NULL),
           if(o.county IS DISTINCT FROM n.county, 'county', NULL),
           if(o.city IS DISTINCT FROM n.city, 'city', NULL),
           if(o.state IS DISTINCT FROM n.state, 'state', NULL),
           if(o.model_year IS DISTINCT FROM n.model_year, 'model_year', NULL),
           if(o.make IS DISTINCT FROM n.make, 'make', NULL),
           if(o.model IS DISTINCT FROM n.model, 'model', NULL),
           if(o.electric_vehicle_type IS DISTINCT FROM n.electric_vehicle_type, 'electric_vehicle_type', NULL))
       END AS changed_columns,
       o.state AS old_state, n.state AS new_state
FROM earlier o FULL JOIN later n USING (vehicle_id)
WHERE changed_columns IS DISTINCT FROM ''
