-- uses: station_outliers
SELECT * FROM station_outliers WHERE report = 'daily_humidity'
