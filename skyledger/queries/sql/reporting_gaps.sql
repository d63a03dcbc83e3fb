-- uses: clean_observations
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours,
       gap_end::DATE - gap_start::DATE - 1 AS empty_days
FROM (
    SELECT station_id, observed_at AS gap_start,
           lead(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS gap_end
    FROM clean_observations
)
WHERE gap_hours > 24
