-- Brute force with the haversine formula.
WITH placed AS (
    SELECT DISTINCT station_id, radians(latitude) AS phi, radians(longitude) AS lam
    FROM stations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
pairs AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((b.phi - a.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((b.lam - a.lam) / 2) ** 2
           ))))::BIGINT AS distance_m
    FROM placed a JOIN placed b ON a.station_id <> b.station_id
)
SELECT station_id,
       (row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id))::INT AS place,
       neighbour_id, distance_m
FROM pairs
WHERE distance_m <= 25000
QUALIFY place <= 3
