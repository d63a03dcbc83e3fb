-- uses: station_table_rows, gates
SELECT station_id, table_name, id, gate_no, message,
       coalesce(CASE checked
           WHEN 'temperature' THEN avg_temperature_c
           WHEN 'humidity' THEN avg_humidity
           WHEN 'wind' THEN avg_wind_speed_kmh
           WHEN 'apparent' THEN avg_apparent_temperature_c
           ELSE avg_temperature_c + avg_humidity
               + coalesce(avg_wind_speed_kmh, avg_apparent_temperature_c)
       END NOT BETWEEN low AND high, null_breaks) AS broken
FROM station_table_rows JOIN gates USING (table_name)
