-- uses: named_registrations
WITH counts AS (
    SELECT state, postal_code, count(*) AS registrations
    FROM named_registrations WHERE regexp_full_match(postal_code, '[0-9]{5}') GROUP BY ALL
), leaders AS (
    SELECT postal_code, first(state ORDER BY registrations DESC, state) AS suggested_state,
           max(registrations) AS support, sum(registrations)::BIGINT AS donors
    FROM counts WHERE state IS NOT NULL GROUP BY ALL
)
SELECT * FROM counts JOIN leaders USING (postal_code)
WHERE NOT EXISTS (SELECT 1 FROM state_codes WHERE code = state)
  AND EXISTS (SELECT 1 FROM state_codes WHERE code = suggested_state)
