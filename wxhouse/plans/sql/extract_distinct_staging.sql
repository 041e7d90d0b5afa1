-- Distinct staging rows, as read back from their CSV export.
SELECT DISTINCT * FROM staging_rows
