-- uses: usable_registrations
WITH counts AS (
    SELECT state, model_year::INT AS model_year,
           count(*) FILTER (WHERE electric_vehicle_type = 'Battery Electric') AS battery,
           count(*) FILTER (WHERE electric_vehicle_type = 'Plug-in Hybrid') AS plug_in,
           count(*) - battery - plug_in AS other_type, battery / nullif(battery + plug_in, 0) AS battery_share
    FROM usable_registrations WHERE regexp_full_match(model_year, '[0-9]{4}') GROUP BY 1, 2
)
SELECT this.*, earlier.battery_share AS prior_battery_share
FROM counts this LEFT JOIN counts earlier ON earlier.state = this.state AND earlier.model_year = this.model_year - 1
