-- uses: dated_readings
SELECT r.*, coalesce(region_code, 'unknown') AS region_code
FROM dated_readings r LEFT JOIN stations USING (station_id)
