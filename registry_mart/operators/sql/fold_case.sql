SELECT record_id, lower(make) AS make, lower(model) AS model FROM registrations
