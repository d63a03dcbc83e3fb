-- uses: both_tables, validate_staged_tables
SELECT * FROM both_tables WHERE (SELECT bool_and(passed) FROM validate_staged_tables)
