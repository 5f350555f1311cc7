SELECT * FROM (
    SELECT 'registrations' AS source_table, record_id AS row_id,
           concat_ws(',', if(state <> '', NULL, 'state'), if(model_year <> '', NULL, 'model_year'),
                     if(make <> '', NULL, 'make'), if(model <> '', NULL, 'model')) AS missing_columns
    FROM registrations
    UNION ALL
    SELECT 'vehicle_specs', spec_id,
           concat_ws(',', if(model <> '', NULL, 'model'), if(model_year <> '', NULL, 'model_year'),
                     if(manufacturer <> '', NULL, 'manufacturer'))
    FROM vehicle_specs
)
WHERE missing_columns <> ''
