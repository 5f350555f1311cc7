-- uses: county_rows
SELECT * EXCLUDE (received_at) FROM county_rows
