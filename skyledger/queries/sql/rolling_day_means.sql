-- uses: daily_calendar
SELECT station_id, utc_day, avg_temperature_c,
       count(avg_temperature_c) OVER last_7 AS days_7,
       avg(avg_temperature_c) OVER last_7 AS mean_7_c,
       count(avg_temperature_c) OVER last_30 AS days_30,
       avg(avg_temperature_c) OVER last_30 AS mean_30_c
FROM daily_calendar
WINDOW last_7 AS (PARTITION BY station_id ORDER BY utc_day RANGE INTERVAL 6 DAY PRECEDING),
       last_30 AS (PARTITION BY station_id ORDER BY utc_day RANGE INTERVAL 29 DAY PRECEDING)
