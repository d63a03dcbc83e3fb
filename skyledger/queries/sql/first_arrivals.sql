-- uses: usable_rows
SELECT min(received_at) AS received_at, station_id, observed_at, observed_at::DATE AS utc_day,
       date_trunc('month', observed_at)::DATE AS month,
       note, precip_type, temperature_c, apparent_temperature_c, humidity,
       wind_speed_kmh, wind_bearing_deg, visibility_km, pressure_millibars
FROM usable_rows
GROUP BY ALL
