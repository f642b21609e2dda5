-- Complete grid rows with wind speed and hourly radiation. (DuckDB)
WITH complete AS (
    SELECT DISTINCT valid_time, round(latitude, 2) AS latitude, round(longitude, 2) AS longitude,
           u10, v10, t2m, ssr, tp
    FROM weather_grid
    WHERE u10 + v10 + t2m + ssr + tp IS NOT NULL
)
SELECT valid_time, latitude, longitude, t2m AS temp_air,
       if(hour(valid_time) = 0, 0, greatest(coalesce(ssr - lag(ssr) OVER place, 0), 0)) AS ghi,
       u10 AS wind_zonal, v10 AS wind_meridional, sqrt(u10 * u10 + v10 * v10) AS wind_speed, tp AS precipitation
FROM complete
WINDOW place AS (PARTITION BY latitude, longitude ORDER BY valid_time)
