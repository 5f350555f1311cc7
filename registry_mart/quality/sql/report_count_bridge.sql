-- uses: county_rows, demographics_distinct
SELECT state, raw_rows,
       (SELECT count(*) FROM usable_registrations WHERE state = s.state) AS valid_rows,
       (SELECT count(DISTINCT record_id) FROM usable_registrations WHERE state = s.state) AS records,
       (SELECT count(DISTINCT vehicle_id) FROM usable_registrations WHERE state = s.state) AS vehicles,
       (SELECT count(*) FROM registrations_distinct WHERE state = s.state) AS distinct_rows,
       (SELECT count(*) FROM county_rows WHERE state = s.state) AS county_table_rows,
       (SELECT count(*) FROM demographics_distinct WHERE state = s.state) AS city_table_rows
FROM (SELECT state, count(*) AS raw_rows FROM named_registrations GROUP BY ALL) s
