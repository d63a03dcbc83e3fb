-- uses: usable_rows
WITH instants AS (
    SELECT DISTINCT station_id, epoch_ms(observed_at) AS ms FROM usable_rows
), steps AS (
    SELECT *, lead(ms) OVER (PARTITION BY station_id ORDER BY ms) - ms AS step FROM instants
), schedules AS (
    SELECT station_id, first(step ORDER BY votes DESC, step) AS every,
           first(phase ORDER BY votes DESC, step, phase_votes DESC, phase) AS anchor
    FROM (
        SELECT *, count(step) OVER (PARTITION BY station_id, step) AS votes,
               count(step) OVER (PARTITION BY station_id, step, phase) AS phase_votes
        FROM (SELECT *, (ms % step + step) % step AS phase FROM steps)
    )
    GROUP BY station_id
), places AS (
    SELECT station_id, every, coalesce((ms - anchor) / every, 0) AS place
    FROM instants JOIN schedules USING (station_id)
)
SELECT station_id, every / 60000 AS interval_minutes,
       count(DISTINCT round(place)) FILTER (abs(place - round(place)) <= 0.125) AS filled_slots,
       (floor(max(place) + 0.125) - ceil(min(place) - 0.125) + 1)::BIGINT AS expected_slots,
       filled_slots / expected_slots AS completeness
FROM places
GROUP BY station_id, every
