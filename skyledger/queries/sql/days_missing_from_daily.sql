-- uses: daily_calendar, station_daily_table, dated_readings
SELECT station_id, utc_day,
       CASE WHEN readings = 0 THEN 'no_readings'
            WHEN at_midnight THEN 'midnight_incomplete'
            ELSE 'no_midnight_reading' END AS reason,
       readings, avg_temperature_c
FROM daily_calendar
LEFT JOIN (SELECT DISTINCT station_id, utc_day, at_midnight FROM dated_readings WHERE at_midnight)
    USING (station_id, utc_day)
ANTI JOIN (SELECT station_id, formatted_date::DATE AS utc_day FROM station_daily_table)
    USING (station_id, utc_day)
