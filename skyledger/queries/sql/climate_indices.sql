-- uses: dated_readings
WITH days AS (
    SELECT station_id, utc_day, year(utc_day)::INTEGER AS year,
           min(temperature_c) AS lowest, max(temperature_c) AS highest,
           bool_and(lower(trim(precip_type, ' ')) = 'none') AS is_dry
    FROM dated_readings
    GROUP BY ALL
), dry_days AS (
    SELECT *, utc_day - (row_number() OVER (PARTITION BY station_id ORDER BY utc_day))::INTEGER
        AS spell
    FROM days
    WHERE is_dry
), spells AS (
    SELECT station_id, year, spell, count(*) AS length FROM dry_days GROUP BY ALL
)
SELECT station_id, year, count(*) AS days,
       count(*) FILTER (lowest < 0) AS frost_days, count(*) FILTER (highest < 0) AS ice_days,
       count(*) FILTER (highest > 25) AS summer_days,
       count(*) FILTER (lowest > 20) AS tropical_nights,
       avg(highest - lowest) AS avg_daily_range_c,
       coalesce(max(longest), 0) AS longest_dry_spell
FROM days
LEFT JOIN (SELECT station_id, year, max(length) AS longest FROM spells GROUP BY ALL)
    USING (station_id, year)
GROUP BY ALL
