-- uses: clean_observations, usable_corrections, correction_history
SELECT 'observation' AS origin, * RENAME (row_id AS origin_id)
FROM clean_observations ANTI JOIN usable_corrections USING (station_id, observed_at)
UNION ALL
SELECT 'correction', correction_id, station_id, observed_at,
       note, precip_type, temperature_c, apparent_temperature_c, humidity,
       wind_speed_kmh, wind_bearing_deg, visibility_km, pressure_millibars
FROM usable_corrections
WHERE change_kind = 'upsert'
  AND correction_id IN (SELECT correction_id FROM correction_history WHERE is_current)
