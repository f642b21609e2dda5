-- The joint daily peak of each tariff's households against the sum of their own peaks. (DuckDB)
WITH half_hours AS (
    SELECT stdortou AS tariff, read_at::DATE AS day, lclid, (hour(read_at) * 2 + minute(read_at) // 30)::INT AS slot,
           max(try_cast(trim(kwh_hh) AS DOUBLE)) AS kwh
    FROM meter_readings
    WHERE read_at IS NOT NULL AND stdortou IS NOT NULL AND regexp_full_match(kwh_hh, ' *-?\d+(\.\d+)? *')
    GROUP BY ALL
),
own AS (
    SELECT tariff, day, count(*) AS n_households, sum(peak) AS own_peaks_kwh
    FROM (SELECT tariff, day, lclid, max(kwh) AS peak FROM half_hours GROUP BY ALL)
    GROUP BY ALL
),
joint AS (
    SELECT tariff, day, round(sum(kwh), 6) AS joint_peak_kwh, slot AS peak_slot
    FROM half_hours
    GROUP BY tariff, day, slot
    QUALIFY row_number() OVER (PARTITION BY tariff, day ORDER BY round(sum(kwh), 6) DESC, slot) = 1
)
SELECT *, joint_peak_kwh / nullif(own_peaks_kwh, 0) AS coincidence FROM own JOIN joint USING (tariff, day)
