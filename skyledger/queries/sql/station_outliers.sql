-- uses: station_table_rows
SELECT report, station_id, id, period_start,
       CASE split_part(report, '_', 2)
           WHEN 'temperature' THEN avg_temperature_c
           WHEN 'humidity' THEN avg_humidity
           WHEN 'wind' THEN avg_wind_speed_kmh
           ELSE avg_apparent_temperature_c
       END AS mean_value
FROM station_table_rows
JOIN (VALUES
    ('daily_temperature', 'daily_weather', -30, 45),
    ('daily_humidity', 'daily_weather', 0, 1),
    ('daily_wind', 'daily_weather', '-Infinity'::DOUBLE, 150),
    ('monthly_temperature', 'monthly_weather', -30, 45),
    ('monthly_apparent', 'monthly_weather', -30, 45),
    ('monthly_humidity', 'monthly_weather', 0, 1)
) AS reports(report, table_name, low, high) USING (table_name)
WHERE mean_value NOT BETWEEN low AND high
