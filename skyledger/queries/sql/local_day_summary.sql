-- uses: dated_readings
SELECT r.station_id, try_cast(left(formatted_date, 10) AS DATE) AS local_day, count(*) AS readings,
       min(r.temperature_c) AS min_temperature_c, max(r.temperature_c) AS max_temperature_c,
       avg(r.temperature_c) AS avg_temperature_c, max(r.wind_speed_kmh) AS max_wind_speed_kmh,
       count(DISTINCT utc_day) AS utc_days
FROM dated_readings r JOIN observations USING (row_id)
GROUP BY ALL
