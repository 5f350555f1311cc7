-- uses: delivered_lines, delivery_headers
WITH shapes AS (
    SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE len(fields) < len(headers)) AS shorter,
           count(*) FILTER (WHERE len(fields) > len(headers)) AS longer
    FROM delivered_lines JOIN delivery_headers USING (file_id)
    WHERE line_no > 1 GROUP BY ALL
)
SELECT file_id,
       nullif(array_to_string([header FOR header IN ['State', 'Model Year', 'Make', 'Model']
                               IF NOT list_contains(coalesce(headers, []), lower(header))], ','),
              '') AS missing_headers,
       coalesce(lines, 0) AS data_lines, coalesce(shorter, 0) AS short_lines, coalesce(longer, 0) AS long_lines,
       CASE WHEN content <> ''
            THEN nullif(first_value(file_id) OVER (PARTITION BY content ORDER BY received_at, file_id), file_id)
       END AS copy_of
FROM registration_files LEFT JOIN delivery_headers USING (file_id) LEFT JOIN shapes USING (file_id)
