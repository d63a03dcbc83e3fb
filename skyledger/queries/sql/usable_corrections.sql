-- uses: parsed_corrections
SELECT * FROM parsed_corrections
WHERE observed_at IS NOT NULL AND (change_kind = 'delete' OR change_kind = 'upsert'
  AND temperature_c IS NOT NULL AND apparent_temperature_c IS NOT NULL
  AND humidity IS NOT NULL AND wind_speed_kmh IS NOT NULL)
