-- uses: monthly_ids, monthly_means, monthly_mode
SELECT * EXCLUDE (readings)
FROM monthly_ids JOIN monthly_means USING (month) JOIN monthly_mode USING (month)
