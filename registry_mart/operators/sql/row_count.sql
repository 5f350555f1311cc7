SELECT count(*) AS count FROM registrations
