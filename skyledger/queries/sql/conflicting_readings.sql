-- uses: clean_observations
SELECT station_id, observed_at, count(*) AS versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       max(temperature_c) - min(temperature_c) AS temperature_spread_c,
       concat_ws(',',
           if(count(DISTINCT [note]) > 1, 'note', NULL),
           if(count(DISTINCT [precip_type]) > 1, 'precip_type', NULL),
           if(count(DISTINCT [temperature_c]) > 1, 'temperature_c', NULL),
           if(count(DISTINCT [apparent_temperature_c]) > 1, 'apparent_temperature_c', NULL),
           if(count(DISTINCT [humidity]) > 1, 'humidity', NULL),
           if(count(DISTINCT [wind_speed_kmh]) > 1, 'wind_speed_kmh', NULL),
           if(count(DISTINCT [wind_bearing_deg]) > 1, 'wind_bearing_deg', NULL),
           if(count(DISTINCT [visibility_km]) > 1, 'visibility_km', NULL),
           if(count(DISTINCT [pressure_millibars]) > 1, 'pressure_millibars', NULL)
       ) AS differing_columns
FROM clean_observations
GROUP BY station_id, observed_at
HAVING count(*) > 1
