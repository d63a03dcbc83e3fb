-- uses: drop_bad_timestamps
SELECT station_id, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 3600) AS within_hour,
       count(*) FILTER (delay > 3600 AND delay <= 86400) AS within_day,
       count(*) FILTER (delay > 86400) AS later,
       median(delay) AS median_delay_s, max(delay) AS max_delay_s,
       count(*) FILTER (observed_at < newest_before) AS out_of_order
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(observed_at)) / 1e6 AS delay,
           max(observed_at) OVER (
               PARTITION BY station_id ORDER BY epoch_us(received_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM drop_bad_timestamps
)
GROUP BY ALL
