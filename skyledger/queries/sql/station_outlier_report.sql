-- uses: station_outliers, station_gate_verdicts
SELECT * FROM station_outliers
WHERE station_id IN (SELECT station_id FROM station_gate_verdicts WHERE passed)
