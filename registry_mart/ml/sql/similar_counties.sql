-- uses: usable_registrations
WITH vectors AS (
    SELECT state, county, manufacturer, model_name, count(*) AS n,
           sqrt(sum(count(*) * count(*)) OVER (PARTITION BY state, county)) AS length
    FROM usable_registrations WHERE county IS NOT NULL
    GROUP BY state, county, manufacturer, model_name
    QUALIFY sum(count(*)) OVER (PARTITION BY state, county) >= 20
), pairs AS (
    SELECT a.state, a.county, b.state AS peer_state, b.county AS peer_county,
           sum(a.n * b.n) / max(a.length * b.length) AS similarity
    FROM vectors a JOIN vectors b USING (manufacturer, model_name)
    WHERE a.state <> b.state OR a.county <> b.county
    GROUP BY ALL
)
SELECT state, county,
       row_number() OVER (
           PARTITION BY state, county ORDER BY round(similarity, 9) DESC, peer_state, peer_county)::INT AS rank_no,
       peer_state, peer_county, similarity
FROM pairs QUALIFY rank_no <= 5
