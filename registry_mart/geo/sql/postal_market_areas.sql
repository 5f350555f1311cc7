WITH RECURSIVE cities AS (
    SELECT state, city, count(*) AS registrations FROM registrations WHERE state <> '' AND city <> '' GROUP BY ALL
), codes AS (
    SELECT DISTINCT state, city, postal_code FROM registrations
    WHERE city <> '' AND regexp_full_match(postal_code, '[0-9]{5}')
), links AS (
    SELECT DISTINCT state, a.city AS member, b.city AS neighbour FROM codes a JOIN codes b USING (state, postal_code)
), reached(state, city, member) AS (
    SELECT state, city, city FROM cities
    UNION
    SELECT state, city, neighbour FROM reached JOIN links USING (state, member)
)
SELECT c.state, c.city, c.registrations, first(m.city ORDER BY m.registrations DESC, m.city) AS area_city,
       count(*) AS area_cities, sum(m.registrations)::BIGINT AS area_registrations
FROM cities c JOIN reached r USING (state, city) JOIN cities m ON m.state = r.state AND m.city = r.member
GROUP BY ALL
