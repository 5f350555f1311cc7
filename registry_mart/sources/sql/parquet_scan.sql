-- uses: csv_scan
SELECT * FROM csv_scan
