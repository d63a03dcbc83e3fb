-- uses: clean_observations
SELECT row_id, station_id, observed_at, temperature_c,
       lag(temperature_c) OVER series AS previous_c, lead(temperature_c) OVER series AS next_c,
       CASE WHEN temperature_c - greatest(previous_c, next_c) > 10 THEN 'up'
            WHEN least(previous_c, next_c) - temperature_c > 10 THEN 'down' END AS direction
FROM clean_observations
WINDOW series AS (PARTITION BY station_id ORDER BY observed_at, row_id)
QUALIFY direction IS NOT NULL
    AND lag(observed_at) OVER series >= observed_at - INTERVAL 6 HOUR
    AND lead(observed_at) OVER series <= observed_at + INTERVAL 6 HOUR
