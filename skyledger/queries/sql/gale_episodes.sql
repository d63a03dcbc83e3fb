-- uses: clean_observations, wind_bands
WITH gales AS (
    SELECT *, lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS previous_at
    FROM clean_observations
    WHERE wind_speed_kmh / 3.6e0 > 20.7e0
), numbered AS (
    SELECT *, count(*) FILTER (observed_at > previous_at + INTERVAL 12 HOUR)
        OVER (PARTITION BY station_id ORDER BY observed_at) AS episode
    FROM gales
), episodes AS (
    SELECT station_id, min(observed_at) AS first_at, max(observed_at) AS last_at,
           count(*) AS readings, max(wind_speed_kmh) AS peak_wind_kmh
    FROM numbered
    GROUP BY station_id, episode
)
SELECT episodes.*, wind_strength
FROM episodes ASOF JOIN wind_bands ON peak_wind_kmh / 3.6e0 <= up_to
