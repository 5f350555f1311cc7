-- uses: usable_registrations, vin_prefix_repair, model_name_suggestions
-- uses: postal_state_suggestions, city_name_standardize
WITH completed AS (
    SELECT r.*, coalesce(v.manufacturer, r.manufacturer) AS new_make, coalesce(v.model_name, r.model_name) AS spelling,
           coalesce(v.model_year, r.model_year) AS new_year, coalesce(s.suggested_state, r.state) AS new_state
    FROM named_registrations r
    LEFT JOIN vin_prefix_repair v ON v.record_id = r.record_id AND 2 * v.support > v.donors
    LEFT JOIN postal_state_suggestions s
           ON s.postal_code = r.postal_code AND s.state IS NOT DISTINCT FROM r.state AND 2 * s.support > s.donors
), typos AS (
    SELECT * FROM model_name_suggestions m
    WHERE candidates = 1 AND 10 * registrations <= (
        SELECT count(*) FROM usable_registrations u
        WHERE u.manufacturer = m.manufacturer AND u.model_name = m.suggested_model)
), corrected AS (
    SELECT r.*, coalesce(suggested_model, spelling) AS new_model, coalesce(standard_city, r.city) AS new_city
    FROM completed r
    LEFT JOIN typos t ON t.manufacturer = new_make AND t.model_name = spelling
    LEFT JOIN city_name_standardize c ON c.state = new_state AND c.city = c.standard_city
          AND regexp_replace(trim(lower(c.city), ' '), ' +', ' ', 'g')
            = regexp_replace(trim(lower(r.city), ' '), ' +', ' ', 'g')
)
SELECT record_id, vehicle_id, vin_prefix, county, new_city AS city, new_state AS state, new_year AS model_year,
       new_make AS make, new_model AS model, electric_vehicle_type, nullif(postal_code, '') AS postal_code,
       nullif(electric_range, '') AS electric_range, nullif(base_price, '') AS base_price,
       nullif(vehicle_location, '') AS vehicle_location, nullif(electric_utility, '') AS electric_utility,
       registered_at, received_at,
       nullif(concat_ws(',', if(new_city IS DISTINCT FROM r.city, 'city', NULL),
                             if(new_state IS DISTINCT FROM r.state, 'state', NULL),
                             if(new_make IS DISTINCT FROM manufacturer, 'make', NULL),
                             if(new_model IS DISTINCT FROM model_name, 'model', NULL),
                             if(new_year IS DISTINCT FROM r.model_year, 'model_year', NULL)), '') AS corrected_columns
FROM corrected r
