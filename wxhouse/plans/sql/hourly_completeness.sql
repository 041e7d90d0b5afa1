-- Hours present, missing and revised per location and local day of the warehouse rows.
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
per_hour AS (
  SELECT location_id, CAST(date AS DATE) AS Date, date_trunc('hour', date) AS h, count(*) AS n
  FROM w GROUP BY location_id, CAST(date AS DATE), date_trunc('hour', date)
)
SELECT location_id, Date, sum(n)::BIGINT AS rows, count(h) AS hours_present,
       sum(CASE WHEN n > 1 THEN 1 ELSE 0 END)::BIGINT AS revised_hours,
       greatest(24 - count(h), 0)::BIGINT AS missing_hours
FROM per_hour GROUP BY location_id, Date
