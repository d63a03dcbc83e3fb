-- uses: first_arrivals
SELECT station_id, utc_day, count(*) AS readings,
       avg(temperature_c) AS avg_temperature_c, avg(humidity) AS avg_humidity,
       avg(wind_speed_kmh) AS avg_wind_speed_kmh,
       CASE WHEN min(received_at) >= TIMESTAMP '2023-05-03' THEN 'inserted'
            WHEN max(received_at) >= TIMESTAMP '2023-05-03' THEN 'updated'
            ELSE 'kept' END AS outcome
FROM first_arrivals
GROUP BY ALL
