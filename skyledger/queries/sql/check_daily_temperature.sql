-- uses: violation_counts
SELECT * FROM violation_counts WHERE gate_no = 2 AND rows_checked > 0
