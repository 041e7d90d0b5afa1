-- Requests' place names matched to gazetteer names (trimmed, lower-cased); lowest place_id wins.
WITH g AS (
  SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS norm, place_id, latitude, longitude,
         row_number() OVER (PARTITION BY lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) ORDER BY place_id) AS rn
  FROM gazetteer WHERE name IS NOT NULL
)
SELECT r.request_id, r.place_name, g.place_id, g.latitude, g.longitude
FROM fetch_requests r
LEFT JOIN g ON g.rn = 1 AND g.norm = lower(regexp_replace(r.place_name, '^\s+|\s+$', '', 'g'))
