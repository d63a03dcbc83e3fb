-- uses: usable_corrections, parsed_rows
SELECT correction_id, row_id, c.station_id, c.observed_at, change_kind,
       row_id IS NOT NULL AS matched, r.temperature_c AS old_temperature_c,
       if(change_kind = 'upsert', c.temperature_c, NULL) AS new_temperature_c
FROM usable_corrections c
LEFT JOIN parsed_rows r
    ON r.station_id = c.station_id AND r.observed_at = c.observed_at
    AND received_at BETWEEN issued_at - INTERVAL 30 DAY AND issued_at + INTERVAL 1 DAY
