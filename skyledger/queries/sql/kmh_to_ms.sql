-- uses: parsed_rows
SELECT row_id, wind_speed_kmh / 3.6e0 AS wind_speed_ms FROM parsed_rows
