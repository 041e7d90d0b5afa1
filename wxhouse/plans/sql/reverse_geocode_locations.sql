-- Brute-force nearest place within 25 km for each distinct response location.
WITH locs AS (
  SELECT DISTINCT location_id, latitude, longitude FROM archive_responses
),
cand AS (
  SELECT l.location_id, l.latitude, l.longitude, g.place_id, 2 * 6371.0 * asin(sqrt(pow(sin(radians(g.latitude - l.latitude) / 2), 2) + cos(radians(l.latitude)) * cos(radians(g.latitude)) * pow(sin(radians(g.longitude - l.longitude) / 2), 2))) AS distance_km,
         CASE WHEN list_contains(map_keys(g.address), 'city') THEN g.address['city'] ELSE '' END AS city
  FROM locs l CROSS JOIN gazetteer g
),
near AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, latitude, longitude ORDER BY distance_km, place_id) AS rn
  FROM cand WHERE distance_km <= 25
),
places AS (
  SELECT l.location_id, l.latitude, l.longitude, n.place_id, n.distance_km, coalesce(n.city, '') AS city
  FROM locs l LEFT JOIN near n
    ON n.rn = 1 AND n.location_id = l.location_id AND n.latitude = l.latitude AND n.longitude = l.longitude
)
SELECT * FROM places
