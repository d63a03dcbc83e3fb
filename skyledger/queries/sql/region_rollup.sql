-- uses: regional_readings
SELECT grain, region AS region_code, period,
       count(DISTINCT station_id) AS stations, count(*) AS readings,
       avg(temperature_c) AS avg_temperature_c, avg(humidity) AS avg_humidity,
       avg(wind_speed_kmh) AS avg_wind_speed_kmh,
       first(precip_type ORDER BY votes DESC, precip_type) AS mode_precip_type
FROM (
    SELECT *, count(precip_type) OVER (PARTITION BY grain, region, period, precip_type) AS votes
    FROM (
        SELECT *, unnest(['month', 'year', 'region', 'network']) AS grain,
               unnest([region_code, region_code, region_code, 'all']) AS region,
               unnest([strftime(month, '%Y-%m'), strftime(month, '%Y'), 'all', 'all']) AS period
        FROM regional_readings
    )
)
GROUP BY grain, region, period
