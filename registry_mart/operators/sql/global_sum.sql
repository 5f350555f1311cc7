-- uses: parse_integer
SELECT try_cast(sum(dollars) AS BIGINT) AS total FROM parse_integer
