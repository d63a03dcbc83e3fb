-- uses: daily_calendar, days_missing_from_daily
SELECT station_id, date_trunc('month', utc_day)::DATE AS month, count(*) AS days,
       count(*) FILTER (has_null) AS null_days,
       count(*) FILTER (bad_temperature) AS bad_temperature_days,
       count(*) FILTER (bad_humidity) AS bad_humidity_days,
       count(*) FILTER (bad_wind) AS negative_wind_days,
       count(*) FILTER (
           reason <> 'no_readings' AND (has_null OR bad_temperature OR bad_humidity OR bad_wind)
       ) AS escaped_days
FROM (
    SELECT *, avg_temperature_c + avg_humidity + avg_wind_speed_kmh IS NULL AS has_null,
           coalesce(avg_temperature_c NOT BETWEEN -50 AND 50, true) AS bad_temperature,
           coalesce(avg_humidity NOT BETWEEN 0 AND 1, true) AS bad_humidity,
           avg_wind_speed_kmh < 0 AS bad_wind
    FROM daily_calendar
)
LEFT JOIN days_missing_from_daily USING (station_id, utc_day)
GROUP BY ALL
