-- uses: first_arrivals, wind_bands
WITH days AS (
    SELECT station_id, utc_day, count(*) AS readings,
           avg(temperature_c) AS avg_temperature_c, avg(humidity) AS avg_humidity,
           avg(wind_speed_kmh) AS avg_wind_speed_kmh
    FROM first_arrivals
    WHERE received_at <= utc_day + 3
    GROUP BY ALL
)
SELECT days.*, wind_strength FROM days ASOF JOIN wind_bands ON avg_wind_speed_kmh / 3.6e0 <= up_to
