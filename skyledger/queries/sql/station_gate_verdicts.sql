-- uses: station_gate_checks
SELECT station_id,
       count(DISTINCT id) FILTER (gate_no <= 4) AS daily_rows,
       count(DISTINCT id) FILTER (gate_no > 4) AS monthly_rows,
       count(DISTINCT id) FILTER (gate_no <= 4 AND broken) AS bad_daily_rows,
       count(DISTINCT id) FILTER (gate_no > 4 AND broken) AS bad_monthly_rows,
       coalesce(array_to_string(list_sort(list(DISTINCT gate_no) FILTER (broken)), ','), '')
           AS failed_gates,
       arg_min(message, gate_no) FILTER (broken) AS message,
       NOT bool_or(broken) AS passed
FROM station_gate_checks
GROUP BY station_id
