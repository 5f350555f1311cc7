-- uses: named_registrations
WITH records AS (
    SELECT DISTINCT record_id, vin_prefix, manufacturer, model_name, model_year,
           manufacturer || model_name || model_year IS NOT NULL AS complete
    FROM named_registrations
), votes AS (
    SELECT r.record_id, r.vin_prefix, d.manufacturer, d.model_name, d.model_year, count(*) AS support
    FROM records r JOIN records d USING (vin_prefix)
    WHERE d.complete AND NOT r.complete
      AND (r.manufacturer = d.manufacturer AND r.model_name = d.model_name AND r.model_year = d.model_year) IS NOT FALSE
    GROUP BY ALL
)
SELECT *, sum(support) OVER (PARTITION BY record_id)::BIGINT AS donors
FROM votes
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY support DESC, manufacturer, model_name, model_year) = 1
