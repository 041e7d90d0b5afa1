-- The fact view built over the refreshed warehouse.
WITH w AS (
SELECT
  CASE WHEN regexp_full_match(key, '[0-9]+') THEN TRY_CAST(key AS BIGINT) END AS key,
  date_UTC AT TIME ZONE 'UTC' AS date_UTC,
  CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
  CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m,
  CASE WHEN isnan(dew_point_2m) THEN NULL ELSE dew_point_2m END AS dew_point_2m,
  CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END AS apparent_temperature,
  CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
  CAST(weather_code AS BIGINT) AS weather_code,
  CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m,
  CASE WHEN isnan(wind_speed_100m) THEN NULL ELSE wind_speed_100m END AS wind_speed_100m,
  CASE WHEN isnan(wind_direction_10m) THEN NULL ELSE wind_direction_10m END AS wind_direction_10m,
  CASE WHEN isnan(wind_direction_100m) THEN NULL ELSE wind_direction_100m END AS wind_direction_100m,
  CAST(is_day AS BIGINT) AS is_day,
  CASE WHEN isnan(sunshine_duration) THEN NULL ELSE sunshine_duration END AS sunshine_duration,
  CAST(location_id AS BIGINT) AS location_id,
  latitude,
  longitude,
  elevation,
  city,
  timezone,
  CAST(UtcOffsetSeconds AS BIGINT) AS UtcOffsetSeconds,
  date
FROM (SELECT DISTINCT * FROM staging_rows) AS d
),
daily AS (
  SELECT
    CAST(date AS DATE) AS Date,
    location_id,
    round(max(temperature_2m), 2) + 0.0 AS MaxTemperature,
    round(min(temperature_2m), 2) + 0.0 AS MinTemperature,
    round(max(apparent_temperature), 2) + 0.0 AS MaxApparentTemperature,
    round(min(apparent_temperature), 2) + 0.0 AS MinApparentTemperature,
    round(sum(precipitation), 2) + 0.0 AS AccumPrecipitation
  FROM w
  GROUP BY CAST(date AS DATE), location_id
),
cities AS (
  SELECT DISTINCT location_id, latitude, longitude, elevation, city, timezone FROM w
),
fact AS (
  SELECT t.Date, t.location_id, c.city, c.latitude, c.longitude,
         t.MaxTemperature, t.MinTemperature, t.MaxApparentTemperature, t.MinApparentTemperature,
         t.AccumPrecipitation
  FROM daily t JOIN cities c ON t.location_id = c.location_id
)
SELECT * FROM fact
