-- uses: dated_readings
SELECT month, count(*) AS readings, avg(temperature_c) AS avg_temperature_c,
       avg(apparent_temperature_c) AS avg_apparent_temperature_c,
       avg(humidity) AS avg_humidity, avg(visibility_km) AS avg_visibility_km,
       avg(pressure_millibars) AS avg_pressure_millibars
FROM dated_readings
GROUP BY ALL
