-- uses: station_days
SELECT station_id, utc_day, coalesce(readings, 0) AS readings,
       avg_temperature_c, avg_humidity, avg_wind_speed_kmh
FROM (
    SELECT station_id,
           unnest(generate_series(min(utc_day), max(utc_day), INTERVAL 1 DAY))::DATE AS utc_day
    FROM station_days
    GROUP BY station_id
)
LEFT JOIN station_days USING (station_id, utc_day)
