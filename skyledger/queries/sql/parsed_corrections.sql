SELECT DISTINCT * REPLACE (
    if(isnan(temperature_c), NULL, temperature_c) AS temperature_c,
    if(isnan(apparent_temperature_c), NULL, apparent_temperature_c) AS apparent_temperature_c,
    if(isnan(humidity), NULL, humidity) AS humidity,
    if(isnan(wind_speed_kmh), NULL, wind_speed_kmh) AS wind_speed_kmh,
    if(isnan(wind_bearing_deg), NULL, wind_bearing_deg) AS wind_bearing_deg,
    if(isnan(visibility_km), NULL, visibility_km) AS visibility_km,
    if(isnan(pressure_millibars), NULL, pressure_millibars) AS pressure_millibars
),
CASE WHEN regexp_full_match(formatted_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}( [+-]\d{4})?')
     THEN make_timestamp(epoch_us(try_strptime(
         left(formatted_date || ' +0000', 29), '%Y-%m-%d %H:%M:%S.%g %z')))
END AS observed_at
FROM corrections
