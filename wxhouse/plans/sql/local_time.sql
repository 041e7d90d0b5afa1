-- Local clock from the UTC instant and the row's own offset.
SELECT key, date_UTC, UtcOffsetSeconds,
       (date_UTC AT TIME ZONE 'UTC') + to_seconds(UtcOffsetSeconds) AS local_date
FROM staging_rows
WHERE date_UTC IS NOT NULL AND UtcOffsetSeconds IS NOT NULL
