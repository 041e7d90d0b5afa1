-- Each response's hourly instants, end excluded.
WITH ax AS (
  SELECT *,
         CASE WHEN hourly.time_end > hourly.time AND hourly.interval > 0
              THEN CAST(ceil((hourly.time_end - hourly.time) / hourly.interval) AS INTEGER) ELSE 0 END AS n
  FROM archive_responses
)
SELECT response_id,
       list_transform(range(0, n), lambda i: to_timestamp(hourly.time + i * hourly.interval)) AS hours
FROM ax
