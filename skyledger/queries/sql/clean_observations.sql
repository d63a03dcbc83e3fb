-- uses: dedup_rows
SELECT * FROM dedup_rows
WHERE observed_at IS NOT NULL
  AND temperature_c IS NOT NULL AND apparent_temperature_c IS NOT NULL
  AND humidity IS NOT NULL AND wind_speed_kmh IS NOT NULL
