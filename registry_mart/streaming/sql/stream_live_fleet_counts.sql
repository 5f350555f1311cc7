-- uses: registry_upsert
SELECT state, city, count(*) AS vehicles,
       count(*) FILTER (WHERE electric_vehicle_type = 'Battery Electric') AS battery_vehicles
FROM registry_upsert GROUP BY ALL
