-- The five nearest other antennas of each antenna standing at the start of 5 June 2025, all pairs compared.
WITH held AS (
  SELECT DISTINCT ON (id) id, latitude, longitude FROM antenna_positions
  WHERE timezone('UTC', valid_from) <= TIMESTAMP '2025-06-05' ORDER BY id, valid_from DESC
), standing AS (SELECT * FROM held WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180), pairs AS (
  SELECT a.id, b.id AS neighbour_id, 2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM standing a JOIN standing b ON a.id <> b.id
), ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_km, neighbour_id) AS rank FROM pairs)
SELECT id, CAST(rank AS INT) AS rank, neighbour_id, distance_km FROM ranked WHERE rank <= 5
