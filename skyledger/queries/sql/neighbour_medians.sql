-- uses: station_days, station_distances
SELECT own.station_id, own.utc_day, own.avg_temperature_c, count(*) AS neighbours,
       median(other.avg_temperature_c) AS neighbour_median_c
FROM station_days own
JOIN station_distances d ON d.station_id = own.station_id AND km <= 100
JOIN station_days other ON other.station_id = neighbour_id AND other.utc_day = own.utc_day
GROUP BY ALL
