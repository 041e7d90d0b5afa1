-- Staging rows with exact repeats (all 22 columns) removed.
SELECT DISTINCT * FROM staging_rows
