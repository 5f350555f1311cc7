SELECT state, count(*) AS count, printf('%.1f', count(*) / sum(count(*)) OVER () * 100)::DOUBLE AS percentage
FROM registrations
GROUP BY state
