-- February 2024 (local days), every location, two variables.
SELECT key, location_id, date, temperature_2m, precipitation
FROM staging_rows
WHERE CAST(date AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
