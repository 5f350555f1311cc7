-- uses: registrations_clean, state_dimension
SELECT * FROM registrations_clean LEFT JOIN state_dimension USING (state)
