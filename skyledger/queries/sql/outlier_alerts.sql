-- uses: dated_readings
SELECT station_id, utc_day, kind, min(observed_at) AS first_at, max(observed_at) AS last_at,
       count(*) AS readings, min(value) AS lowest, max(value) AS highest
FROM (
    SELECT *, 'cold' AS kind, temperature_c AS value FROM dated_readings WHERE temperature_c < -30
    UNION ALL SELECT *, 'heat', temperature_c FROM dated_readings WHERE temperature_c > 45
    UNION ALL SELECT *, 'humidity', humidity FROM dated_readings WHERE humidity NOT BETWEEN 0 AND 1
    UNION ALL SELECT *, 'wind', wind_speed_kmh FROM dated_readings WHERE wind_speed_kmh > 150
)
GROUP BY ALL
