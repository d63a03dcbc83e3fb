-- uses: dated_readings
SELECT month, first(precip_type ORDER BY votes DESC, precip_type) AS mode_precip_type
FROM (SELECT month, precip_type, count(precip_type) AS votes FROM dated_readings GROUP BY ALL)
GROUP BY ALL
