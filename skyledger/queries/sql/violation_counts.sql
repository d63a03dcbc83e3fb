-- uses: station_gate_checks, gates
SELECT station_id, gate_no, gates.table_name, gates.message, count(id) AS rows_checked,
       count(id) FILTER (broken) AS violations, violations = 0 AS passed
FROM (
    SELECT DISTINCT station_id, unnest(range(1, 9))::INTEGER AS gate_no FROM station_monthly_table
)
JOIN gates USING (gate_no)
LEFT JOIN station_gate_checks USING (station_id, gate_no)
GROUP BY station_id, gate_no, gates.table_name, gates.message
