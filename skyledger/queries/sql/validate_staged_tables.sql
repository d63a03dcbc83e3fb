-- uses: both_tables, gates
SELECT gate_no, table_name, message, count(id) AS rows_checked,
       count(id) FILTER (coalesce(CASE checked
           WHEN 'temperature' THEN avg_temperature_c
           WHEN 'humidity' THEN avg_humidity
           WHEN 'wind' THEN avg_wind_speed_kmh
           WHEN 'apparent' THEN avg_apparent_temperature_c
           ELSE avg_temperature_c + avg_humidity
               + coalesce(avg_wind_speed_kmh, avg_apparent_temperature_c)
       END NOT BETWEEN low AND high, null_breaks)) AS violations,
       violations = 0 AS passed
FROM gates LEFT JOIN both_tables USING (table_name)
GROUP BY gate_no, table_name, message
