-- uses: drop_bad_timestamps
SELECT row_id, formatted_date, date_trunc('month', observed_at)::DATE AS month
FROM drop_bad_timestamps
