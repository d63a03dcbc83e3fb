-- uses: clean_observations
SELECT row_id, measure, station_id, observed_at, bad_value,
       if(bad_value < low, 'low', 'high') AS side
FROM (
    FROM clean_observations UNPIVOT (bad_value FOR measure IN (
        temperature_c, apparent_temperature_c, humidity, wind_speed_kmh))
)
JOIN (VALUES
    ('temperature_c', -50, 50), ('apparent_temperature_c', -50, 50),
    ('humidity', 0, 1), ('wind_speed_kmh', 0, 'Infinity'::DOUBLE)
) AS ranges(measure, low, high) USING (measure)
WHERE bad_value NOT BETWEEN low AND high
