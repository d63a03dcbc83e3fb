-- uses: usable_rows, wind_bands
SELECT station_id, station_name, region_code, row_id, observed_at, precip_type,
       temperature_c, humidity, wind_speed_kmh, wind_strength
FROM usable_rows
LEFT JOIN stations USING (station_id)
ASOF JOIN wind_bands ON wind_speed_kmh / 3.6e0 <= up_to
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC, row_id) = 1
