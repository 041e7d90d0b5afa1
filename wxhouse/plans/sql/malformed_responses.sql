-- Responses whose arrays do not all have the axis length.
WITH ax AS (
  SELECT *,
         CASE WHEN hourly.time_end > hourly.time AND hourly.interval > 0
              THEN CAST(ceil((hourly.time_end - hourly.time) / hourly.interval) AS INTEGER) ELSE 0 END AS n
  FROM archive_responses
),
chk AS (
  SELECT response_id, n AS expected_hours,
         list_filter([CASE WHEN coalesce(len(hourly.variables[1]) <> n, true) THEN 'temperature_2m' END,
         CASE WHEN coalesce(len(hourly.variables[2]) <> n, true) THEN 'relative_humidity_2m' END,
         CASE WHEN coalesce(len(hourly.variables[3]) <> n, true) THEN 'dew_point_2m' END,
         CASE WHEN coalesce(len(hourly.variables[4]) <> n, true) THEN 'apparent_temperature' END,
         CASE WHEN coalesce(len(hourly.variables[5]) <> n, true) THEN 'precipitation' END,
         CASE WHEN coalesce(len(hourly.variables[6]) <> n, true) THEN 'weather_code' END,
         CASE WHEN coalesce(len(hourly.variables[7]) <> n, true) THEN 'wind_speed_10m' END,
         CASE WHEN coalesce(len(hourly.variables[8]) <> n, true) THEN 'wind_speed_100m' END,
         CASE WHEN coalesce(len(hourly.variables[9]) <> n, true) THEN 'wind_direction_10m' END,
         CASE WHEN coalesce(len(hourly.variables[10]) <> n, true) THEN 'wind_direction_100m' END,
         CASE WHEN coalesce(len(hourly.variables[11]) <> n, true) THEN 'is_day' END,
         CASE WHEN coalesce(len(hourly.variables[12]) <> n, true) THEN 'sunshine_duration' END], lambda x: x IS NOT NULL) AS bad_variables
  FROM ax
)
SELECT * FROM chk WHERE len(bad_variables) > 0
