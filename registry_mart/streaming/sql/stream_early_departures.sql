-- uses: usable_registrations
SELECT DISTINCT record_id, update_id, vehicle_id, r.state, if(change_kind = 'remove', NULL, u.state) AS new_state,
       nullif(change_kind, '') AS change_kind, registered_at, changed_at
FROM usable_registrations r JOIN registration_updates u USING (vehicle_id)
WHERE changed_at BETWEEN registered_at AND registered_at + INTERVAL 720 HOUR
  AND (change_kind = 'remove' OR nullif(u.state, '') <> r.state)
