-- uses: station_months, located_stations
WITH parallels AS (
    SELECT *, unnest(range(latitude::INTEGER - 3, latitude::INTEGER + 4))::INTEGER AS grid_lat
    FROM located_stations
), points AS (
    SELECT *, unnest(range(-180, 180))::INTEGER AS grid_lon FROM parallels WHERE abs(grid_lat) <= 89
), distances AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(grid_lat - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(grid_lat))
           * pow(sin(radians(grid_lon - longitude) / 2), 2)))) AS km
    FROM points
)
SELECT grid_lat, grid_lon, month, count(*) AS stations,
       weighted_avg(avg_temperature_c, 1 / pow(greatest(km, 1), 2)) AS temperature_c
FROM distances JOIN station_months USING (station_id)
WHERE km <= 150
GROUP BY grid_lat, grid_lon, month
