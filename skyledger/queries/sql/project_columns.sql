-- uses: daily_table
SELECT id, formatted_date, avg_temperature_c, avg_humidity, avg_wind_speed_kmh FROM daily_table
