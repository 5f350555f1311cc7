-- uses: usable_registrations, catalog_clean
-- DuckDB counts edits in bytes, so the characters of each pair are first mapped to single bytes.
WITH listed AS (SELECT DISTINCT manufacturer, model_name FROM catalog_clean),
unlisted AS (
    SELECT manufacturer, model_name, count(*) AS registrations
    FROM usable_registrations ANTI JOIN listed USING (manufacturer, model_name) GROUP BY ALL
), pairs AS (
    SELECT manufacturer, u.model_name, l.model_name AS spelling,
           array_to_string(list_distinct(regexp_extract_all(u.model_name || spelling, '(?s).')), '') AS alphabet,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
           levenshtein(translate(u.model_name, alphabet, bytes), translate(spelling, alphabet, bytes)) AS distance
    FROM unlisted u JOIN listed l USING (manufacturer)
    WHERE abs(length(u.model_name) - length(l.model_name)) <= 2
)
SELECT manufacturer, model_name, registrations, first(spelling ORDER BY distance, spelling) AS suggested_model,
       min(distance)::INT AS edits, count(spelling) AS candidates
FROM unlisted LEFT JOIN (SELECT * FROM pairs WHERE distance <= 2) USING (manufacturer, model_name)
GROUP BY ALL
