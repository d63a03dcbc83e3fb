-- uses: fill_missing, wind_bands
SELECT row_id, wind_strength
FROM fill_missing ASOF JOIN wind_bands ON wind_speed_kmh / 3.6e0 <= up_to
