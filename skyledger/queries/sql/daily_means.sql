-- uses: dated_readings
SELECT utc_day, count(*) AS readings,
       avg(temperature_c) AS avg_temperature_c, avg(humidity) AS avg_humidity,
       avg(wind_speed_kmh) AS avg_wind_speed_kmh
FROM dated_readings
GROUP BY ALL
