-- uses: dated_readings, station_days
SELECT station_id, hour(observed_at)::INTEGER AS utc_hour, count(*) AS readings,
       avg(temperature_c - avg_temperature_c) AS temperature_departure_c,
       avg(wind_speed_kmh - avg_wind_speed_kmh) AS wind_departure_kmh
FROM dated_readings JOIN station_days USING (station_id, utc_day)
WHERE station_days.readings >= 2
GROUP BY ALL
