-- uses: parsed_rows
SELECT min(row_id) AS row_id, station_id, observed_at,
       note, precip_type, temperature_c, apparent_temperature_c, humidity,
       wind_speed_kmh, wind_bearing_deg, visibility_km, pressure_millibars
FROM parsed_rows
GROUP BY ALL
