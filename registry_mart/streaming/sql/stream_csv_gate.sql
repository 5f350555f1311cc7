-- uses: csv_delivery_ingest
WITH files AS (
    SELECT file_id,
           CASE WHEN headers IS NULL THEN 'empty'
                WHEN list_has_all(headers, ['state', 'model year', 'make', 'model']) THEN 'accepted'
                ELSE 'bad_header' END AS status
    FROM registration_files LEFT JOIN delivery_headers USING (file_id)
), lines AS (SELECT file_id, state || model_year || make || model IS NOT NULL AS complete FROM csv_delivery_ingest)
SELECT file_id, status, count(*) FILTER (WHERE status = 'accepted' AND complete) AS published_rows,
       count(*) FILTER (WHERE status = 'accepted' AND NOT complete) AS quarantined_rows
FROM files LEFT JOIN lines USING (file_id)
GROUP BY ALL
