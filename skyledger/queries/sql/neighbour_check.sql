-- uses: neighbour_medians
SELECT *, avg_temperature_c - neighbour_median_c AS difference_c
FROM neighbour_medians
WHERE neighbours >= 2 AND round(abs(difference_c), 6) > 5
