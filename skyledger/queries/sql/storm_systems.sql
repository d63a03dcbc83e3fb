-- uses: station_days, station_distances
WITH RECURSIVE gales AS (
    SELECT *, row_number() OVER (ORDER BY utc_day, station_id) AS node
    FROM station_days
    WHERE avg_wind_speed_kmh / 3.6e0 > 20.7e0
), in_range AS (
    SELECT station_id, neighbour_id FROM station_distances WHERE km <= 100
    UNION SELECT station_id, station_id FROM gales
), links AS (
    SELECT a.node, b.node AS other
    FROM gales a
    JOIN in_range USING (station_id)
    JOIN gales b ON b.station_id = neighbour_id AND abs(a.utc_day - b.utc_day) <= 1
), reached(node, origin) AS (
    SELECT node, node FROM gales
    UNION
    SELECT other, origin FROM reached JOIN links USING (node) WHERE origin < other
)
SELECT min(utc_day) AS first_day, arg_min(station_id, node) AS first_station_id,
       max(utc_day) AS last_day, count(DISTINCT station_id) AS stations, count(*) AS gale_days,
       max(avg_wind_speed_kmh) AS peak_wind_kmh
FROM gales JOIN (SELECT node, min(origin) AS system FROM reached GROUP BY node) USING (node)
GROUP BY system
