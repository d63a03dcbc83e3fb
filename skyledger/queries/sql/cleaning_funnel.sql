-- uses: dedup_rows, drop_missing_measures
SELECT o.station_id, count(*) AS raw_rows, count(*) - count(d.row_id) AS repeats,
       count(d.row_id) FILTER (m.row_id IS NULL) AS missing_measure,
       count(d.row_id) FILTER (m.row_id IS NOT NULL AND observed_at IS NULL) AS bad_time,
       count(observed_at) FILTER (m.row_id IS NOT NULL) AS clean_rows
FROM observations o
LEFT JOIN dedup_rows d ON d.row_id = o.row_id
LEFT JOIN drop_missing_measures m ON m.row_id = o.row_id
GROUP BY ALL
