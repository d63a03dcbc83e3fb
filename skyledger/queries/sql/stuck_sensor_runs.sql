-- uses: clean_observations
SELECT station_id, first(row_id ORDER BY observed_at, row_id) AS first_row_id,
       min(observed_at) AS run_start, max(observed_at) AS run_end, count(*) AS readings,
       temperature_c
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY observed_at, row_id)
        - row_number() OVER (PARTITION BY station_id, temperature_c ORDER BY observed_at, row_id)
        AS run
    FROM clean_observations
)
GROUP BY station_id, temperature_c, run
HAVING readings >= 6 AND run_end >= run_start + INTERVAL 6 HOUR
