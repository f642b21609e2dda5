WITH flows AS (
    SELECT DISTINCT area, column_label AS other FROM power_series WHERE dataset = 'crossborder_flows'
), borders AS (
    SELECT area, string_agg(other, ',' ORDER BY other) AS neighbours
    FROM (SELECT area, other FROM flows UNION SELECT other, area FROM flows)
    WHERE area <> other
    GROUP BY area
), types AS (
    SELECT area, string_agg(name, ',' ORDER BY name) AS production_types
    FROM (
        SELECT DISTINCT area, regexp_replace(
            lower(replace(trim(regexp_replace(column_label, '[(),'']', '', 'g'), ' '), ' ', '_')),
            '_actual_(aggregated|consumption)$', '') AS name
        FROM power_series
        WHERE dataset = 'generation'
    )
    GROUP BY area
), listed AS (
    SELECT code AS area, kind, eic_code, area_name, time_zone FROM master_data WHERE kind = 'area'
)
SELECT area, kind IS NOT NULL AS is_listed, eic_code, area_name, time_zone,
    coalesce(neighbours, '') AS neighbours, coalesce(production_types, '') AS production_types
FROM (SELECT area FROM listed UNION SELECT area FROM power_series UNION SELECT other FROM flows)
LEFT JOIN listed USING (area) LEFT JOIN borders USING (area) LEFT JOIN types USING (area)
