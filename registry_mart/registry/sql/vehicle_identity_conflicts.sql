-- uses: ordered_events
SELECT vehicle_id,
       concat_ws(',', if(count(DISTINCT lower(trim(vin_prefix, ' '))) > 1, 'vin_prefix', NULL),
                      if(count(DISTINCT lower(trim(model_year, ' '))) > 1, 'model_year', NULL),
                      if(count(DISTINCT lower(trim(make, ' '))) > 1, 'make', NULL),
                      if(count(DISTINCT lower(trim(model, ' '))) > 1, 'model', NULL)) AS conflicting_columns,
       max(received_at) AS last_received_at
FROM ordered_events GROUP BY vehicle_id HAVING conflicting_columns != ''
