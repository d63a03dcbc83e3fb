-- uses: parsed_rows
SELECT row_id, coalesce(p.wind_speed_kmh, 0) AS wind_speed_kmh, p.wind_speed_kmh IS NULL AS filled
FROM parsed_rows p
