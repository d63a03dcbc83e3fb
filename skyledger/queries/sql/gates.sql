-- Each gate as the range that a value must lie in, and whether a null breaks it.
SELECT * FROM (VALUES
    (1, 'daily_weather', 'all_means', '-Infinity'::DOUBLE, 'Infinity'::DOUBLE, true,
     'Missing values in daily data!'),
    (2, 'daily_weather', 'temperature', -50, 50, true, 'Temperature out of range!'),
    (3, 'daily_weather', 'humidity', 0, 1, true, 'Humidity out of range!'),
    (4, 'daily_weather', 'wind', 0, 'Infinity'::DOUBLE, false, 'Negative wind speed!'),
    (5, 'monthly_weather', 'all_means', '-Infinity'::DOUBLE, 'Infinity'::DOUBLE, true,
     'Missing values in monthly data!'),
    (6, 'monthly_weather', 'temperature', -50, 50, true, 'Temperature out of range!'),
    (7, 'monthly_weather', 'apparent', -50, 50, true, 'Monthly apparent temperature out of range!'),
    (8, 'monthly_weather', 'humidity', 0, 1, true, 'Humidity out of range!')
) AS gates(gate_no, table_name, checked, low, high, null_breaks, message)
