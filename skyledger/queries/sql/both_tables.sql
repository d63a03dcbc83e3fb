-- uses: daily_table, monthly_table
SELECT table_name, id, period_start, temperature_c, wind_strength, avg_wind_speed_kmh,
       avg_temperature_c, avg_apparent_temperature_c, avg_humidity, avg_visibility_km,
       avg_pressure_millibars, mode_precip_type
FROM (
    SELECT *, 'daily_weather' AS table_name, formatted_date::DATE AS period_start FROM daily_table
    UNION ALL BY NAME
    SELECT *, 'monthly_weather' AS table_name, month AS period_start FROM monthly_table
)
