-- One row per hour of each well-formed response, raw values.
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
)
SELECT response_id, location_id, CAST(pos AS INTEGER) AS pos,
       to_timestamp(hourly.time + pos * hourly.interval) AS date_UTC,
       hourly.variables[1][pos + 1] AS temperature_2m,
       hourly.variables[2][pos + 1] AS relative_humidity_2m,
       hourly.variables[3][pos + 1] AS dew_point_2m,
       hourly.variables[4][pos + 1] AS apparent_temperature,
       hourly.variables[5][pos + 1] AS precipitation,
       hourly.variables[6][pos + 1] AS weather_code,
       hourly.variables[7][pos + 1] AS wind_speed_10m,
       hourly.variables[8][pos + 1] AS wind_speed_100m,
       hourly.variables[9][pos + 1] AS wind_direction_10m,
       hourly.variables[10][pos + 1] AS wind_direction_100m,
       hourly.variables[11][pos + 1] AS is_day,
       hourly.variables[12][pos + 1] AS sunshine_duration
FROM hours
