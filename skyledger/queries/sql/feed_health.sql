-- uses: parsed_rows
SELECT date_trunc('hour', received_at) AS hour_at, count(*) AS raw_rows,
       count(*) FILTER (observed_at IS NULL) AS bad_time,
       count(*) FILTER (temperature_c + apparent_temperature_c + humidity + wind_speed_kmh IS NULL)
           AS missing_measure,
       count(*) FILTER (received_at > observed_at + INTERVAL 1 DAY) AS over_a_day_late
FROM parsed_rows
GROUP BY ALL
