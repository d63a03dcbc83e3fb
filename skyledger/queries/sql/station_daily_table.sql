-- uses: dated_readings, station_days, wind_bands
SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY row_id) AS id,
       observed_at AS formatted_date,
       precip_type, temperature_c, apparent_temperature_c, humidity, wind_speed_kmh,
       visibility_km, pressure_millibars, wind_strength,
       avg_temperature_c, avg_humidity, avg_wind_speed_kmh
FROM dated_readings
JOIN station_days USING (station_id, utc_day)
ASOF JOIN wind_bands ON avg_wind_speed_kmh / 3.6e0 <= up_to
WHERE at_midnight AND is_complete
