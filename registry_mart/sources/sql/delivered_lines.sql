-- Every non-empty line of every delivery as a list of fields. Line 1 is the header.
WITH lines AS (
    SELECT file_id, unnest(kept) AS line, generate_subscripts(kept, 1) AS line_no
    FROM (
        SELECT file_id, [line FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS kept
        FROM registration_files
    )
)
SELECT file_id, line_no,
       [if(field LIKE ',"%"', replace(field[3:-2], '""', '"'), field[2:])
        FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,]*)')] AS fields
FROM lines
