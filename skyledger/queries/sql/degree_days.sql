-- uses: station_days
SELECT *, sum(heating) OVER so_far AS heating_to_date, sum(cooling) OVER so_far AS cooling_to_date
FROM (
    SELECT station_id, date_trunc('month', utc_day)::DATE AS month, count(*) AS days,
           sum(greatest(18 - avg_temperature_c, 0)) AS heating,
           sum(greatest(avg_temperature_c - 18, 0)) AS cooling
    FROM station_days
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY station_id, year(month) ORDER BY month)
