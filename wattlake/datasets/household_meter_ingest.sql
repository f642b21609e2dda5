-- Typed meter readings that have a time. (DuckDB)
WITH meters AS (
    SELECT lclid, stdortou AS tariff, read_at,
           CASE WHEN regexp_full_match(kwh_hh, ' *-?\d+(\.\d+)? *') THEN trim(kwh_hh)::DOUBLE END AS energy_kwh
    FROM meter_readings
    WHERE read_at IS NOT NULL
)
SELECT * FROM meters
