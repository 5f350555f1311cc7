-- uses: delivered_lines
SELECT file_id, [lower(field) FOR field IN fields] AS headers FROM delivered_lines WHERE line_no = 1
