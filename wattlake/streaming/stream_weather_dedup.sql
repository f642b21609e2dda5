-- One weather row per time and place. (DuckDB)
SELECT DISTINCT valid_time, latitude, longitude, u10, v10, t2m, ssr, tp FROM weather_grid
