-- uses: dated_readings, station_days, wind_bands
SELECT row_id, station_id, observed_at, temperature_c, humidity, wind_speed_kmh,
       avg_temperature_c, avg_humidity, avg_wind_speed_kmh, wind_strength
FROM dated_readings
JOIN station_days USING (station_id, utc_day)
ASOF JOIN wind_bands ON avg_wind_speed_kmh / 3.6e0 <= up_to
WHERE is_complete
