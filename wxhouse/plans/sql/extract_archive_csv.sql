-- Hourly observations of the well-formed responses, as read back from their CSV export.
WITH ax AS (
  SELECT *,
         CASE WHEN hourly.time_end > hourly.time AND hourly.interval > 0
              THEN CAST(ceil((hourly.time_end - hourly.time) / hourly.interval) AS INTEGER) ELSE 0 END AS n
  FROM archive_responses
),
wf AS (
  SELECT * FROM ax WHERE coalesce(len(hourly.variables[1]) = n, false) AND coalesce(len(hourly.variables[2]) = n, false) AND coalesce(len(hourly.variables[3]) = n, false) AND coalesce(len(hourly.variables[4]) = n, false) AND coalesce(len(hourly.variables[5]) = n, false) AND coalesce(len(hourly.variables[6]) = n, false) AND coalesce(len(hourly.variables[7]) = n, false) AND coalesce(len(hourly.variables[8]) = n, false) AND coalesce(len(hourly.variables[9]) = n, false) AND coalesce(len(hourly.variables[10]) = n, false) AND coalesce(len(hourly.variables[11]) = n, false) AND coalesce(len(hourly.variables[12]) = n, false)
),
hours AS (
  SELECT wf.*, p.pos FROM wf, LATERAL (SELECT unnest(range(0, wf.n)) AS pos) p
),
locs AS (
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
SELECT to_timestamp(hourly.time + pos * hourly.interval) AS date_UTC,
       CAST(CAST(hourly.variables[1][pos + 1] AS VARCHAR) AS DOUBLE) AS temperature_2m,
       CAST(CAST(hourly.variables[2][pos + 1] AS VARCHAR) AS DOUBLE) AS relative_humidity_2m,
       CAST(CAST(hourly.variables[3][pos + 1] AS VARCHAR) AS DOUBLE) AS dew_point_2m,
       CAST(CAST(hourly.variables[4][pos + 1] AS VARCHAR) AS DOUBLE) AS apparent_temperature,
       CAST(CAST(hourly.variables[5][pos + 1] AS VARCHAR) AS DOUBLE) AS precipitation,
       TRY_CAST(trunc(hourly.variables[6][pos + 1]) AS INTEGER) AS weather_code,
       CAST(CAST(hourly.variables[7][pos + 1] AS VARCHAR) AS DOUBLE) AS wind_speed_10m,
       CAST(CAST(hourly.variables[8][pos + 1] AS VARCHAR) AS DOUBLE) AS wind_speed_100m,
       CAST(CAST(hourly.variables[9][pos + 1] AS VARCHAR) AS DOUBLE) AS wind_direction_10m,
       CAST(CAST(hourly.variables[10][pos + 1] AS VARCHAR) AS DOUBLE) AS wind_direction_100m,
       TRY_CAST(trunc(hourly.variables[11][pos + 1]) AS INTEGER) AS is_day,
       CAST(CAST(hourly.variables[12][pos + 1] AS VARCHAR) AS DOUBLE) AS sunshine_duration,
       h.location_id, h.latitude, h.longitude, h.elevation, coalesce(p.city, '') AS city,
       decode(h.timezone) AS timezone, h.UtcOffsetSeconds,
       (to_timestamp(hourly.time + pos * hourly.interval) AT TIME ZONE 'UTC') + to_seconds(h.UtcOffsetSeconds) AS date
FROM hours h LEFT JOIN places p
  ON p.location_id = h.location_id AND p.latitude = h.latitude AND p.longitude = h.longitude
