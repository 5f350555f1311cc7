SELECT DISTINCT * FROM registrations
