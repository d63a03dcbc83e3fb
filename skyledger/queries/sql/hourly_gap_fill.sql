-- uses: clean_observations
WITH points AS (
    SELECT station_id, observed_at, avg(temperature_c) AS value FROM clean_observations GROUP BY ALL
), grid AS (
    SELECT station_id, unnest(generate_series(
        date_trunc('hour', min(observed_at)), max(observed_at), INTERVAL 1 HOUR)) AS hour_at
    FROM points
    GROUP BY station_id
), bracketed AS (
    SELECT g.station_id, hour_at, a.value AS start_c, b.value AS end_c,
           epoch_us(hour_at) - epoch_us(a.observed_at) AS elapsed,
           epoch_us(b.observed_at) - epoch_us(a.observed_at) AS width
    FROM grid g
    ASOF JOIN points a ON a.station_id = g.station_id AND a.observed_at <= hour_at
    ASOF JOIN points b ON b.station_id = g.station_id AND b.observed_at >= hour_at
)
SELECT station_id, hour_at,
       CASE WHEN width = 0 THEN start_c
            WHEN width <= 6 * 3.6e9 THEN start_c + (end_c - start_c) * elapsed / width
       END AS temperature_c,
       CASE WHEN width = 0 THEN 'observed'
            WHEN width <= 6 * 3.6e9 THEN 'interpolated'
            ELSE 'missing' END AS fill_kind
FROM bracketed
