-- The newest description of each dataset. (DuckDB)
SELECT schema_name, submitted_at::DATE AS crawl_date,
       coalesce(try_cast(regexp_extract(data_date, '^\d{4}-\d\d-\d\d$') AS DATE), submitted_at::DATE) AS data_date,
       data_source, license, description, contact,
       try_cast(regexp_extract(temporal_start, '^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?$') AS TIMESTAMP) AS temporal_start,
       try_cast(regexp_extract(temporal_end, '^\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?$') AS TIMESTAMP) AS temporal_end
FROM registry_updates
QUALIFY row_number() OVER (PARTITION BY schema_name ORDER BY submitted_at DESC, update_id DESC) = 1
