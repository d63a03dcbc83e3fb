SELECT station_id, measure, count(*) FILTER (raw IS NULL) AS null_rows,
       count(*) FILTER (isnan(raw)) AS nan_rows, count(value) AS value_rows,
       count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (
    SELECT *, if(isnan(raw), NULL, raw) AS value
    FROM observations UNPIVOT INCLUDE NULLS (raw FOR measure IN (
        temperature_c, apparent_temperature_c, humidity, wind_speed_kmh,
        wind_bearing_deg, visibility_km, pressure_millibars))
)
GROUP BY ALL
