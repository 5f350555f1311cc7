-- uses: registrations_clean
SELECT * FROM registrations_clean
