-- uses: dated_readings
SELECT station_id, month,
       count(*) FILTER (kind = 'none') AS n_none, count(*) FILTER (kind = 'rain') AS n_rain,
       count(*) FILTER (kind = 'snow') AS n_snow, count(*) FILTER (kind = 'sleet') AS n_sleet,
       count(*) FILTER (kind = 'hail') AS n_hail,
       count(*) FILTER (kind NOT IN ('none', 'rain', 'snow', 'sleet', 'hail')) AS n_other,
       count(*) FILTER (kind IS NULL) AS n_missing,
       count(DISTINCT utc_day) FILTER (kind IN ('rain', 'snow', 'sleet', 'hail')) AS wet_days
FROM (SELECT *, lower(trim(precip_type, ' ')) AS kind FROM dated_readings)
GROUP BY ALL
