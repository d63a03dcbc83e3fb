-- uses: station_days
WITH outlier_days AS (
    SELECT *, 'cold' AS kind, avg_temperature_c AS value FROM station_days WHERE value < -30
    UNION ALL SELECT *, 'heat', avg_temperature_c FROM station_days WHERE avg_temperature_c > 45
    UNION ALL SELECT *, 'wind', avg_wind_speed_kmh FROM station_days WHERE avg_wind_speed_kmh > 150
), spells AS (
    SELECT *,
        utc_day - (row_number() OVER (PARTITION BY station_id, kind ORDER BY utc_day))::INTEGER
            AS spell
    FROM outlier_days
)
SELECT station_id, kind, min(utc_day) AS first_day, max(utc_day) AS last_day, count(*) AS days,
       if(kind = 'cold', min(value), max(value)) AS peak_value
FROM spells
GROUP BY station_id, kind, spell
HAVING count(*) >= 2
