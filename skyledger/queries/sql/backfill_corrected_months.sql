-- uses: corrected_months, usable_corrections
SELECT * EXCLUDE (readings), EXISTS (
    FROM usable_corrections c
    WHERE c.station_id = m.station_id AND date_trunc('month', observed_at)::DATE = m.month
) AS rebuilt
FROM corrected_months m
