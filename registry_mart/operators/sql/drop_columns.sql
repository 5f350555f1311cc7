SELECT * EXCLUDE (vehicle_id, vin_prefix, postal_code, vehicle_location) FROM registrations
