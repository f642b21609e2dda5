SELECT DISTINCT area AS country, list_year, unit_code, unit_name, production_type,
    coalesce(voltage_kv, 0) AS voltage_kv, coalesce(installed_mw, 0) AS installed_mw
FROM unit_capacities
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY area, list_year)
