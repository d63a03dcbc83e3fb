-- uses: station_months
SELECT m.station_id, m.month, m.avg_temperature_c, count(*) OVER season AS years,
       avg(m.avg_temperature_c) OVER season AS normal_c,
       m.avg_temperature_c - normal_c AS anomaly_c,
       m.avg_temperature_c - earlier.avg_temperature_c AS year_change_c
FROM station_months m
LEFT JOIN station_months earlier
    ON earlier.station_id = m.station_id AND earlier.month + INTERVAL 1 YEAR = m.month
WINDOW season AS (PARTITION BY m.station_id, month(m.month))
