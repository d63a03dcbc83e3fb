-- uses: station_distances
SELECT station_id,
       (row_number() OVER (PARTITION BY station_id ORDER BY round(km, 3), neighbour_id))::INTEGER
           AS neighbour_no,
       neighbour_id, round(km, 3) AS distance_km
FROM station_distances
QUALIFY neighbour_no <= 3
