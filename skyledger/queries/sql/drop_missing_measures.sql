SELECT * FROM observations
WHERE NOT isnan(temperature_c) AND NOT isnan(apparent_temperature_c)
  AND NOT isnan(humidity) AND NOT isnan(wind_speed_kmh)
