-- uses: clean_observations
SELECT *, (temperature_c - median_c) / mad_c AS score
FROM (
    SELECT *, median(abs(temperature_c - median_c))
        OVER (PARTITION BY station_id, month(observed_at)) AS mad_c
    FROM (
        SELECT row_id, station_id, observed_at, temperature_c,
               median(temperature_c) OVER (PARTITION BY station_id, month(observed_at)) AS median_c
        FROM clean_observations
    )
)
WHERE mad_c > 0 AND abs(temperature_c - median_c) > 5 * mad_c
