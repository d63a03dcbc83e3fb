-- uses: violation_counts
SELECT * FROM violation_counts WHERE gate_no = 5 AND rows_checked > 0
