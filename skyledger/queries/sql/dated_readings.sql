-- uses: clean_observations
SELECT *, observed_at::DATE AS utc_day, date_trunc('month', observed_at)::DATE AS month,
       observed_at = observed_at::DATE AS at_midnight,
       note IS NOT NULL AND precip_type IS NOT NULL AND wind_bearing_deg IS NOT NULL
           AND visibility_km IS NOT NULL AND pressure_millibars IS NOT NULL AS is_complete
FROM clean_observations
