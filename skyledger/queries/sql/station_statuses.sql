-- uses: station_gate_verdicts, station_months
SELECT station_id, if(passed, 'published', 'held') AS status, message,
       if(passed, daily_rows, NULL) AS daily_rows, if(passed, monthly_rows, NULL) AS monthly_rows,
       max(avg_temperature_c) FILTER (passed) AS warmest_month_c
FROM station_gate_verdicts JOIN station_months USING (station_id)
GROUP BY ALL
