-- The wind classes with their inclusive upper bounds in m/s.
SELECT * FROM (VALUES
    (1, 'Calm', 1.5e0), (2, 'Light Air', 3.3e0), (3, 'Light Breeze', 5.4e0),
    (4, 'Gentle Breeze', 7.9e0), (5, 'Moderate Breeze', 10.7e0), (6, 'Fresh Breeze', 13.8e0),
    (7, 'Strong Breeze', 17.1e0), (8, 'Near Gale', 20.7e0), (9, 'Gale', 24.4e0),
    (10, 'Strong Gale', 28.4e0), (11, 'Storm', 32.6e0), (12, 'Violent Storm', 'Infinity'::DOUBLE)
) AS bands(band_no, wind_strength, up_to)
