-- The first five rows in location then time order.
SELECT * FROM staging_rows
ORDER BY location_id ASC NULLS LAST, date ASC NULLS LAST, key ASC NULLS LAST, date_UTC ASC NULLS LAST, temperature_2m ASC NULLS LAST, relative_humidity_2m ASC NULLS LAST, dew_point_2m ASC NULLS LAST, apparent_temperature ASC NULLS LAST, precipitation ASC NULLS LAST, weather_code ASC NULLS LAST, wind_speed_10m ASC NULLS LAST, wind_speed_100m ASC NULLS LAST, wind_direction_10m ASC NULLS LAST, wind_direction_100m ASC NULLS LAST, is_day ASC NULLS LAST, sunshine_duration ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST, elevation ASC NULLS LAST, city ASC NULLS LAST, timezone ASC NULLS LAST, UtcOffsetSeconds ASC NULLS LAST
LIMIT 5
