-- uses: first_arrivals, station_monthly_table
SELECT m.*, count(*) AS readings,
       CASE WHEN min(received_at) >= TIMESTAMP '2023-05-03' THEN 'inserted'
            WHEN max(received_at) >= TIMESTAMP '2023-05-03' THEN 'updated'
            ELSE 'kept' END AS outcome
FROM station_monthly_table m JOIN first_arrivals USING (station_id, month)
GROUP BY ALL
