-- The backfill and forward slices that each meter needs. (DuckDB)
WITH extents AS (
    SELECT lclid, min(read_at) AS earliest, max(read_at) AS latest,
           TIMESTAMP '2012-12-26' AS wanted_from, TIMESTAMP '2013-02-28 23:00:00' AS wanted_to
    FROM meter_readings
    GROUP BY lclid
),
ranges AS (
    SELECT lclid, 'backfill' AS direction, wanted_from AS opens, least(earliest, wanted_to) AS closes
    FROM extents WHERE earliest IS NOT NULL
    UNION ALL
    SELECT lclid, 'forward', greatest(coalesce(latest, wanted_from), wanted_from), wanted_to FROM extents
),
slices AS (
    SELECT *, unnest(range(opens, closes, INTERVAL 28 DAY)) AS slice_from
    FROM ranges WHERE opens + INTERVAL 2 DAY <= closes
)
SELECT lclid, direction, row_number() OVER (PARTITION BY lclid, direction ORDER BY slice_from)::INT AS slice_no,
       slice_from, least(slice_from + INTERVAL 28 DAY, closes) AS slice_to
FROM slices
