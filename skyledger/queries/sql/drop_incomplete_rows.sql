-- uses: attach_daily_means
SELECT * FROM attach_daily_means WHERE COLUMNS(*) IS NOT NULL
