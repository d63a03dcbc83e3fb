-- uses: parsed_rows
SELECT row_id, station_id, temperature_c FROM parsed_rows
WHERE temperature_c IS NULL OR temperature_c NOT BETWEEN -50 AND 50
