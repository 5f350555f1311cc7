-- uses: rejected_rows_quarantine, demographics_distinct
SELECT 'registrations' AS branch, (SELECT count(*) FROM registrations) AS rows_in,
       (SELECT count(*) FROM rejected_rows_quarantine WHERE source_table = 'registrations') AS rows_rejected,
       (SELECT count(*) FROM registrations_distinct) AS rows_out
UNION ALL
SELECT 'catalog', (SELECT count(*) FROM vehicle_specs),
       (SELECT count(*) FROM rejected_rows_quarantine WHERE source_table = 'vehicle_specs'),
       (SELECT count(*) FROM catalog_clean)
UNION ALL
SELECT 'states', (SELECT count(*) FROM state_population), 0, (SELECT count(*) FROM state_dimension)
UNION ALL
SELECT 'merged', (SELECT count(*) FROM registrations_distinct), 0, (SELECT count(*) FROM demographics_distinct)
