-- uses: clean_observations, daily_means
SELECT r.*, avg_temperature_c, avg_humidity, avg_wind_speed_kmh
FROM clean_observations r LEFT JOIN daily_means ON observed_at = utc_day::TIMESTAMP
