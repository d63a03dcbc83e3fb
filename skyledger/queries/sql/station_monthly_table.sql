-- uses: station_months
SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY month) AS id,
       * EXCLUDE (station_id, readings)
FROM station_months
