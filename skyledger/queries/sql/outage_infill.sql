-- uses: daily_calendar, nearest_stations
WITH plausible AS (
    SELECT station_id, utc_day, avg_temperature_c AS mean FROM daily_calendar
    WHERE avg_temperature_c BETWEEN -50 AND 50
), offsets AS (
    SELECT n.station_id, neighbour_id, median(own.mean - other.mean) AS shift
    FROM nearest_stations n
    JOIN plausible own ON own.station_id = n.station_id
    JOIN plausible other ON other.station_id = neighbour_id AND other.utc_day = own.utc_day
    GROUP BY ALL
    HAVING count(*) >= 10
), offers AS (
    SELECT o.station_id, utc_day, mean + shift AS offer
    FROM offsets o JOIN plausible p ON p.station_id = neighbour_id
)
SELECT station_id, utc_day, count(offer) AS stand_ins, median(offer) AS estimate_c
FROM daily_calendar LEFT JOIN offers USING (station_id, utc_day)
WHERE readings = 0
GROUP BY ALL
