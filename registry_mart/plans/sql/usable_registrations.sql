-- uses: named_registrations
SELECT * FROM named_registrations
WHERE state IS NOT NULL AND model_year IS NOT NULL AND manufacturer IS NOT NULL AND model_name IS NOT NULL
