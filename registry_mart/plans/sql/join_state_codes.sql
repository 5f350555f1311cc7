SELECT nullif(p.state_name, '') AS state_name, nullif(c.code, '') AS state,
       nullif(p.popestimate2019, '') AS popestimate2019,
       (SELECT count(*) FROM registrations r WHERE r.state = nullif(c.code, '')) AS registrations
FROM state_population p LEFT JOIN state_codes c ON nullif(p.state_name, '') = c.state_name
