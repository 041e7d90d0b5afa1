"""wxhouse: hourly weather observations as Spark DataFrame jobs.

The package turns archive responses (one row per location holding parallel
hourly arrays) into hourly observations, validates and publishes them as
keyed JSON messages, streams those messages into a staging table, rebuilds a
deduplicated warehouse table and derives a location dimension, a daily
rollup and a fact view for dashboards.

Layout:

- ``schemas``     one field list that generates every record schema
- ``functions``   Column helpers (time, keys, JSON, numeric conversions)
- ``operators``   DataFrame -> DataFrame transforms
- ``sources``     readers and writers (files, topic folders, JDBC, tables)
- ``streaming``   Structured Streaming jobs over the message topic
- ``plans``       composed jobs and the named queries over stored tables
"""

__all__ = ["schemas"]
