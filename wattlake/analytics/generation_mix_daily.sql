-- Mean net generation per area and day, a column per production type. (DuckDB)
WITH cells AS (
    SELECT * FROM power_series
    QUALIFY row_number() OVER (PARTITION BY area, dataset, column_label, ts ORDER BY fetched_at DESC) = 1
),
named AS (
    SELECT *, translate(lower(trim(regexp_replace(column_label, '[(),'']', '', 'g'))), ' /-', '___') AS name
    FROM cells WHERE dataset = 'generation'
),
net AS (
    SELECT area, ts, regexp_replace(name, '_actual_(aggregated|consumption)$', '') AS kind,
           sum(coalesce(cell_value, 0) * if(suffix(name, '_actual_consumption'), -1, 1)) AS mw
    FROM named
    GROUP BY ALL
)
SELECT area, ts::DATE AS day,
       avg(mw) FILTER (kind = 'biomass') AS biomass,
       avg(mw) FILTER (kind = 'fossil_hard_coal') AS fossil_hard_coal,
       avg(mw) FILTER (kind = 'geothermal') AS geothermal,
       avg(mw) FILTER (kind = 'nuclear') AS nuclear,
       avg(mw) FILTER (kind = 'fossil_brown_coal_lignite') AS fossil_brown_coal_lignite,
       avg(mw) FILTER (kind = 'fossil_coal_derived_gas') AS fossil_coal_derived_gas,
       avg(mw) FILTER (kind = 'hydro_run_of_river_and_poundage') AS hydro_run_of_river_and_poundage,
       avg(mw) FILTER (kind = 'waste') AS waste,
       avg(mw) FILTER (kind = 'hydro_pumped_storage') AS storage,
       avg(mw) FILTER (kind = 'solar') AS solar,
       avg(mw) FILTER (kind = 'wind_offshore') AS wind_offshore,
       avg(mw) FILTER (kind = 'wind_onshore') AS wind_onshore,
       avg(mw) FILTER (kind = 'other_renewable') AS other_renewable,
       avg(mw) FILTER (kind = 'hydro_water_reservoir') AS hydro_water_reservoir,
       avg(mw) FILTER (kind = 'fossil_gas') AS fossil_gas
FROM net
GROUP BY ALL
