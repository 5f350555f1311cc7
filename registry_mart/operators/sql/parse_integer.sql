SELECT record_id, base_price,
       CASE WHEN regexp_full_match(base_price, ' *[+-]?[0-9]+ *') THEN try_cast(base_price AS BIGINT) END AS dollars
FROM registrations
