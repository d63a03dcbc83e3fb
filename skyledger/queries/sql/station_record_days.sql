-- uses: station_days
SELECT station_id, kind,
       (row_number() OVER (
           PARTITION BY station_id, kind
           ORDER BY if(kind = 'coldest', mean_value, -mean_value), utc_day))::INTEGER AS place,
       utc_day, mean_value, readings
FROM (
    SELECT *, unnest(['hottest', 'coldest', 'windiest']) AS kind,
           round(unnest([avg_temperature_c, avg_temperature_c, avg_wind_speed_kmh]), 9)
               AS mean_value
    FROM station_days
)
QUALIFY place <= 3
