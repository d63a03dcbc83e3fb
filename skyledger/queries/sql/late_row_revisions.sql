-- uses: first_arrivals, wind_bands
SELECT station_id, utc_day, first_readings, final_readings,
       first_avg_temperature_c, final_avg_temperature_c,
       first_band.wind_strength AS first_wind_strength,
       final_band.wind_strength AS final_wind_strength, settled_at
FROM (
    SELECT station_id, utc_day, count(*) FILTER (received_at < utc_day + 1) AS first_readings,
           count(*) AS final_readings,
           avg(temperature_c) FILTER (received_at < utc_day + 1) AS first_avg_temperature_c,
           avg(temperature_c) AS final_avg_temperature_c,
           avg(wind_speed_kmh) FILTER (received_at < utc_day + 1) AS first_wind,
           avg(wind_speed_kmh) AS final_wind, max(received_at) AS settled_at
    FROM first_arrivals
    GROUP BY ALL
)
ASOF LEFT JOIN wind_bands first_band ON first_wind / 3.6e0 <= first_band.up_to
ASOF JOIN wind_bands final_band ON final_wind / 3.6e0 <= final_band.up_to
WHERE final_readings > first_readings
