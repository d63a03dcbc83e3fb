-- uses: station_daily_table, station_monthly_table
SELECT *, 'daily_weather' AS table_name, formatted_date::DATE AS period_start
FROM station_daily_table
UNION ALL BY NAME
SELECT *, 'monthly_weather' AS table_name, month AS period_start FROM station_monthly_table
