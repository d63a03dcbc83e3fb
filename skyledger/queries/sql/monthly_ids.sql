-- uses: monthly_means
SELECT row_number() OVER (ORDER BY month) AS id, month FROM monthly_means
