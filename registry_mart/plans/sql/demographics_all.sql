-- uses: county_rows
SELECT * EXCLUDE (record_id, received_at) FROM county_rows
