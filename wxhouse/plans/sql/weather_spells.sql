-- Runs of consecutive frost, wet or dry days at each location.
WITH daily AS (
  SELECT
    CAST(date AS DATE) AS day,
    CAST(location_id AS BIGINT) AS location_id,
    round(min(CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END), 2) + 0.0 AS low,
    round(sum(CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END), 2) + 0.0 AS rain
  FROM (SELECT DISTINCT * FROM staging_rows) AS d
  WHERE date IS NOT NULL AND location_id IS NOT NULL
  GROUP BY ALL
),
kinds AS (
  SELECT *, 'frost' AS kind FROM daily WHERE low < 0
  UNION ALL SELECT *, 'wet' FROM daily WHERE rain > 0
  UNION ALL SELECT *, 'dry' FROM daily WHERE rain = 0
),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY location_id, kind ORDER BY day) AS INTEGER) AS run FROM kinds
)
SELECT location_id, kind, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days,
       min(low) AS MinTemperature, round(sum(rain), 2) + 0.0 AS AccumPrecipitation
FROM runs GROUP BY location_id, kind, run
