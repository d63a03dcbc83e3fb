-- uses: drop_incomplete_rows
SELECT row_number() OVER (ORDER BY row_id) AS id, row_id, station_id, observed_at
FROM drop_incomplete_rows
