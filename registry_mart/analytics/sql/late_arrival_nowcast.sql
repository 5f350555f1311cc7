-- uses: usable_registrations
WITH purchases AS (
    SELECT state, date_trunc('month', timezone('UTC', registered_at))::DATE AS month_start,
           date_diff('month', month_start, DATE '2020-12-01') AS age,
           date_diff('month', month_start, timezone('UTC', received_at)::DATE) AS delay
    FROM usable_registrations
), shares AS (
    SELECT waited AS age,
           (SELECT avg((delay <= waited)::INT) FROM purchases WHERE age >= 4 AND delay <= age) AS completeness
    FROM range(4) t(waited)
)
SELECT state, month_start, count(*) FILTER (WHERE delay <= age) AS reported, completeness,
       reported / nullif(completeness, 0) AS estimated, count(*) AS actual
FROM purchases JOIN shares USING (age) GROUP BY state, month_start, completeness
