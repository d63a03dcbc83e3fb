-- uses: drop_incomplete_rows, wind_bands
SELECT row_number() OVER (ORDER BY row_id) AS id, observed_at AS formatted_date,
       precip_type, temperature_c, apparent_temperature_c, humidity, wind_speed_kmh,
       visibility_km, pressure_millibars, wind_strength,
       avg_temperature_c, avg_humidity, avg_wind_speed_kmh
FROM drop_incomplete_rows ASOF JOIN wind_bands ON avg_wind_speed_kmh / 3.6e0 <= up_to
