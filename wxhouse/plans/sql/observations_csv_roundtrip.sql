-- Every staging row, as read back from its CSV export.
SELECT * FROM staging_rows
