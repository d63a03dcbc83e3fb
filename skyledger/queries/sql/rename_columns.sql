-- uses: daily_table
SELECT * RENAME (precip_type AS "precip type") FROM daily_table
