-- uses: drop_bad_timestamps
SELECT * FROM drop_bad_timestamps
WHERE temperature_c IS NOT NULL AND apparent_temperature_c IS NOT NULL
  AND humidity IS NOT NULL AND wind_speed_kmh IS NOT NULL
