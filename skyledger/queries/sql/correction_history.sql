-- uses: usable_corrections
SELECT correction_id, station_id, observed_at, row_number() OVER versions AS version_no,
       change_kind, if(change_kind = 'upsert', temperature_c, NULL) AS temperature_c,
       issued_at AS valid_from, lead(issued_at) OVER versions AS valid_to,
       valid_to IS NULL AS is_current
FROM usable_corrections
WINDOW versions AS (PARTITION BY station_id, observed_at ORDER BY issued_at, correction_id)
