-- uses: delivered_lines, delivery_headers
SELECT file_id,
       nullif(fields[list_position(headers, 'vin (1-10)')], '') AS vin_prefix,
       nullif(fields[list_position(headers, 'county')], '') AS county,
       nullif(fields[list_position(headers, 'city')], '') AS city,
       nullif(fields[list_position(headers, 'state')], '') AS state,
       nullif(fields[list_position(headers, 'model year')], '') AS model_year,
       nullif(fields[list_position(headers, 'make')], '') AS make,
       nullif(fields[list_position(headers, 'model')], '') AS model,
       nullif(fields[list_position(headers, 'electric vehicle type')], '') AS electric_vehicle_type
FROM delivered_lines JOIN delivery_headers USING (file_id)
WHERE line_no > 1
