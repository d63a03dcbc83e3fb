-- uses: located_stations
-- Every pair by brute force, against which the grid searches are checked.
SELECT a.station_id, b.station_id AS neighbour_id,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
FROM located_stations a JOIN located_stations b ON a.station_id <> b.station_id
