-- Message keys from the local time and the location id.
WITH k AS (
  SELECT location_id, date,
         substr(strftime(date, '%Y%m%d%H%M%S'), 1, 14) || printf('%03d', location_id) AS key_text
  FROM staging_rows WHERE date IS NOT NULL AND location_id IS NOT NULL
)
SELECT location_id, date, key_text, CAST(key_text AS BIGINT) AS key_number FROM k
