"""The three jobs of the daily chain, as ordered calls.

1. ``ingest_archive``: landed archive responses and the gazetteer become
   validated, keyed JSON messages appended to the topic; rows failing
   validation are kept aside with their failing fields.
2. ``stream_to_staging`` (see :mod:`wxhouse.streaming.staging`): the topic
   is decoded into the staging table.
3. ``refresh_warehouse``: staging rows are deduplicated, conformed and
   replace the warehouse table.
4. ``build_models``: the location dimension and daily rollup tables are
   rebuilt in full and the fact view is defined over them.

Every step is DataFrame work on the executors; only small metrics (row
counts by outcome) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wxhouse.operators import models
from wxhouse.operators.archive import hourly_unnest, may_have_nulls, normalize_observations, with_shape_check
from wxhouse.operators.geo import DEFAULT_MAX_KM, reverse_geocode
from wxhouse.operators.joins import join_lookup
from wxhouse.operators.messages import complete_observations, encode_messages, with_null_fields
from wxhouse.sources.csvfiles import read_csv, write_csv
from wxhouse.sources.topic import FILES_PER_BATCH, hadoop_path, publish_to_folder, read_topic_folder, stream_topic_folder
from wxhouse.sources.warehouse import replace_table, replace_view
from wxhouse.schemas import OBSERVATION_NAMES, observation_schema
from wxhouse.streaming import staging as staging_stream


@dataclass
class PublishResult:
    sent: int
    rejected: int


def archive_observations(responses: DataFrame, gazetteer: DataFrame, max_km: float = DEFAULT_MAX_KM) -> DataFrame:
    """Hourly observations of the well-formed responses, named by the nearest gazetteer place."""
    places = reverse_geocode(responses.select("location_id", "latitude", "longitude"), gazetteer, max_km)
    return normalize_observations(responses, places)


def publish_observations(observations: DataFrame, topic_dir: str, rejects_dir: str | None = None, suspects: DataFrame | None = None) -> PublishResult:
    """Validate observations (no field may be null), publish valid ones as keyed messages, keep the rest.

    Valid rows are appended to the topic folder; rejected rows, with the names
    of their null fields, are written under ``rejects_dir``. Each output has a
    pass of its own: the steps work row by row, so a second read costs less than
    storing every observation. The second pass reads ``suspects`` only, if given:
    observations among which all rejected ones are. The counts are observed during
    the writes.
    """
    sent_obs = Observation("sent")
    valid = with_null_fields(observations).where(F.size("errors") == 0).observe(sent_obs, F.count(F.lit(1)).alias("rows"))
    publish_to_folder(encode_messages(valid.select(*OBSERVATION_NAMES)), topic_dir)
    rejected = 0
    if rejects_dir is not None:
        rej_obs = Observation("rejected")
        bad = with_null_fields(observations if suspects is None else suspects).where(F.size("errors") > 0).observe(rej_obs, F.count(F.lit(1)).alias("rows"))
        bad.write.mode("append").parquet(rejects_dir)
        rejected = int(rej_obs.get.get("rows", 0))
    return PublishResult(sent=int(sent_obs.get.get("rows", 0)), rejected=rejected)


def keep_malformed(responses: DataFrame, path: str) -> None:
    """Append the responses that cannot be unnested to ``path``, whole, with the variables at fault."""
    with_shape_check(responses).where(F.size("bad_variables") > 0).write.mode("append").parquet(path)


def ingest_archive(responses: DataFrame, gazetteer: DataFrame, topic_dir: str, rejects_dir: str | None = None,
                   max_km: float = DEFAULT_MAX_KM, malformed_dir: str | None = None) -> PublishResult:
    """Landed responses to validated, keyed messages in the topic folder.

    Malformed responses have no observations; they are kept under ``malformed_dir``.
    """
    if malformed_dir is not None:
        keep_malformed(responses, malformed_dir)
    suspects = archive_observations(may_have_nulls(responses), gazetteer, max_km) if rejects_dir is not None else None
    return publish_observations(archive_observations(responses, gazetteer, max_km), topic_dir, rejects_dir, suspects)


def export_observations_csv(observations: DataFrame, path: str) -> None:
    """Write observations as one CSV export with a header, replacing the previous export."""
    write_csv(observations.select(*OBSERVATION_NAMES), path)


def read_observations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an observation export with the fixed 21-column schema."""
    return read_csv(spark, path, observation_schema("staging"))


MONTH_COLUMN = "local_month"


def refresh_warehouse(staging: DataFrame, table: str, path: str | None = None,
                      partition_by_month: bool = False) -> DataFrame:
    """Deduplicate and conform the staging rows and replace the warehouse table with them.

    With ``partition_by_month`` the table gets a ``local_month`` partition
    column ('yyyy-MM' of the local clock), so queries over a range of local
    days read only the months they need. The models select their columns by
    name, so they work on either layout.
    """
    rows = models.warehouse_rows(staging)
    if not partition_by_month:
        return replace_table(rows, table, path=path)
    # Each task sorts its rows by month, so it writes one month folder at a time.
    monthly = rows.withColumn(MONTH_COLUMN, F.substring(F.col("date").cast("string"), 1, 7))
    return replace_table(monthly.sortWithinPartitions(MONTH_COLUMN), table, path=path, partition_by=[MONTH_COLUMN])


def build_models(spark: SparkSession, warehouse_table: str, database: str) -> DataFrame:
    """Rebuild the dimension and rollup tables in full and define the fact view; returns the fact."""
    warehouse = spark.table(warehouse_table)
    replace_table(models.city_dimension(warehouse), f"{database}.stg_cities")
    replace_table(models.daily_weather(warehouse), f"{database}.stg_temperatures")
    measures = ", ".join(f"t.{m}" for m in models.DAILY_MEASURES)
    return replace_view(
        spark,
        f"{database}.fact_weather",
        f"SELECT t.Date, t.location_id, c.city, c.latitude, c.longitude, {measures} "
        f"FROM {database}.stg_temperatures t JOIN {database}.stg_cities c ON t.location_id = c.location_id",
    )


def ingest_step(responses: DataFrame, gazetteer: DataFrame, work_dir: str) -> PublishResult:
    """Append the landed responses' messages to the topic under ``work_dir``, and what is set aside beside it."""
    return ingest_archive(responses, gazetteer, f"{work_dir}/topic", rejects_dir=f"{work_dir}/rejected",
                          malformed_dir=f"{work_dir}/malformed")


def stream_step(spark: SparkSession, work_dir: str) -> DataFrame:
    """Decode the topic's new messages into the staging folder under ``work_dir``; returns all staging rows."""
    staging_dir, progress = f"{work_dir}/staging", f"{work_dir}/progress"
    staging_stream.run_to_end(
        stream_topic_folder(spark, f"{work_dir}/topic", max_files_per_trigger=FILES_PER_BATCH),
        staging_stream.folder_writer(staging_dir, progress), progress,
    )
    return staging_stream.read_staging_folder(spark, staging_dir)


def daily_chain(spark: SparkSession, responses: DataFrame, gazetteer: DataFrame, work_dir: str,
                database: str) -> DataFrame:
    """The whole chain in order; returns the fact view.

    1. ingest the landed responses into a topic folder under ``work_dir``;
    2. stream that topic into a staging folder (resumable from its progress);
    3. refresh the warehouse table ``<database>.weather_staging``;
    4. rebuild the dimension and rollup tables and the fact view.

    The same folders and database serve every run: the stream goes on where it
    stopped, and messages sent again do not change the fact.
    """
    ingest_step(responses, gazetteer, work_dir)
    refresh_warehouse(stream_step(spark, work_dir), f"{database}.weather_staging")
    return build_models(spark, f"{database}.weather_staging", database)


def record_run(spark: SparkSession, work_dir: str, database: str, run: int) -> DataFrame:
    """Append to the ledger under ``work_dir`` what the topic, staging and tables hold after a run; returns the ledger."""
    positions = read_topic_folder(spark, f"{work_dir}/topic").groupBy("partition", "offset").count().agg(F.sum("count"), F.count("*")).first()
    staging = staging_stream.read_staging_folder(spark, f"{work_dir}/staging").count()
    tables = [spark.table(f"{database}.{name}").count() for name in ("weather_staging", "stg_cities", "stg_temperatures", "fact_weather")]
    columns = ["topic_rows", "topic_positions", "staging_rows", "warehouse_rows", "dimension_rows", "rollup_rows", "fact_rows"]
    schema = ", ".join(["run int", *(f"{c} bigint" for c in columns)])
    ledger = f"{work_dir}/runs"
    row = (run, positions[0] or 0, positions[1], staging, *tables)
    spark.createDataFrame([row], schema).write.mode("append").parquet(ledger)
    return spark.read.schema(schema).parquet(ledger)


def backfill_missing_hours(responses: DataFrame, gazetteer: DataFrame, staging: DataFrame, work_dir: str) -> DataFrame:
    """Send the archive's hours that staging lacks through the topic under ``work_dir``; returns all rows added so far.

    An hour is missing when neither ``staging`` nor an earlier backfill has its
    location and instant. Both sides are compared by these two columns only, and
    the missing hours then pick the observations to build, so a run that finds
    little to do moves little. Observations with a null field are never sent, and
    exact repeats are sent once.
    """
    spark, hour = responses.sparkSession, ["location_id", "date_UTC"]
    staged = staging.select(*hour)
    files, earlier = hadoop_path(spark, f"{work_dir}/staging")
    if files.exists(earlier):
        staged = staged.unionByName(staging_stream.read_staging_folder(spark, f"{work_dir}/staging").select(*hour))
    missing = hourly_unnest(responses, keep=["location_id"]).select(*hour).distinct().join(staged, hour, "left_anti")
    found = join_lookup(complete_observations(archive_observations(responses, gazetteer)), missing, hour, "left_semi")
    publish_to_folder(encode_messages(found.distinct()), f"{work_dir}/topic")
    return stream_step(spark, work_dir)
