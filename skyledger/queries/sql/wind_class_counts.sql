-- uses: wind_class, fill_missing, wind_bands
SELECT station_id, band_no, wind_strength, count(row_id) AS readings,
       count(row_id) FILTER (c.filled) AS filled,
       count(row_id) / sum(count(row_id)) OVER (PARTITION BY station_id) AS share
FROM (SELECT DISTINCT station_id, unnest(range(1, 13))::INTEGER AS band_no FROM observations)
JOIN wind_bands USING (band_no)
LEFT JOIN (
    SELECT row_id, station_id, wind_strength, filled
    FROM observations JOIN wind_class USING (row_id) JOIN fill_missing USING (row_id)
) c USING (station_id, wind_strength)
GROUP BY station_id, band_no, wind_strength
