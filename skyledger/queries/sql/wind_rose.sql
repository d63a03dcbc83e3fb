-- uses: regional_readings, wind_bands
SELECT region_code, floor((wind_bearing_deg + 11.25) / 22.5)::INTEGER % 16 AS sector,
       wind_strength, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY region_code) AS share
FROM regional_readings ASOF JOIN wind_bands ON wind_speed_kmh / 3.6e0 <= up_to
WHERE wind_bearing_deg BETWEEN 0 AND 360
GROUP BY region_code, sector, wind_strength
