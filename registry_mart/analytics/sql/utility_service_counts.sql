-- uses: usable_registrations
WITH lists AS (
    SELECT state, list_distinct([nullif(trim(piece, ' '), '') FOR piece IN split(electric_utility, '|')]) AS names
    FROM usable_registrations
), served AS (
    SELECT state, unnest(if(len(names) > 0, names, [NULL])) AS utility, greatest(len(names), 1) AS sharers FROM lists
)
SELECT state, utility, count(*) AS registrations, count(*) FILTER (WHERE sharers = 1) AS sole_registrations,
       fsum(1 / sharers) AS shared_registrations
FROM served GROUP BY ALL
