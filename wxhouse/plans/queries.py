"""Named queries over a folder of stored tables.

Each function takes a session and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that have to
write (exports, topic folders, warehouse and model tables, stream progress)
write under a new folder inside the session's checkpoint folder and return
what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxhouse.functions.address import address_city as _address_city
from wxhouse.functions.keys import key_number, message_key, message_key_from_text
from wxhouse.functions.jsonfields import encode_records
from wxhouse.functions.timefns import local_clock
from wxhouse.operators import archive, geo, messages, models, reshape, spells, validation
from wxhouse.operators.fetch import fetch_plan as _fetch_plan
from wxhouse.operators.fetch import pending_requests
from wxhouse.operators.landing import from_responses, land_responses
from wxhouse.operators.rain import heaviest_rain as _heaviest_rain
from wxhouse.plans import jobs
from wxhouse.schemas import observation_schema, staging_schema
from wxhouse.session import new_work_dir
from wxhouse.sources import tables
from wxhouse.sources.csvfiles import read_csv, write_csv
from wxhouse.sources.topic import publish_to_folder, read_topic_folder, stream_topic_table
from wxhouse.sources.warehouse import create_database, replace_table
from wxhouse.streaming import live
from wxhouse.streaming import staging as staging_stream

# Dashboard parameters: the month shown, and the locations (None: every location).
DASHBOARD_MONTH = "2024-02"
DASHBOARD_LOCATIONS = None

# Range selection parameters: local days (both included), locations and variables.
RANGE_START = dt.date(2024, 2, 1)
RANGE_END = dt.date(2024, 2, 29)
RANGE_LOCATIONS = None
RANGE_VARIABLES = ["temperature_2m", "precipitation"]

# The first of two daily runs has the responses fetched before this instant.
FIRST_RUN_UNTIL = dt.datetime(2024, 4, 16, tzinfo=dt.timezone.utc)

SAMPLE_SIZE = 200
SAMPLE_SEED = 42
PREVIEW_SIZE = 5


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back (cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _run_database(spark: SparkSession, work: str) -> str:
    name = "wx_" + os.path.basename(work).replace("-", "_")
    create_database(spark, name, os.path.join(work, "db"))
    return name


# ---------------------------------------------------------------- archive responses

def time_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Each response's hourly UTC instants, end excluded."""
    return archive.time_axis(tables.read_responses(spark, folder))


def malformed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses whose arrays do not match their time axis, with the offending variable names."""
    return archive.malformed_responses(tables.read_responses(spark, folder))


def hourly_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hour of each well-formed response, raw 32-bit values."""
    return archive.hourly_unnest(tables.read_responses(spark, folder))


def reverse_geocode_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct response location named by the nearest gazetteer place within 25 km."""
    responses = tables.read_responses(spark, folder)
    return geo.reverse_geocode(
        responses.select("location_id", "latitude", "longitude"), tables.read_gazetteer(spark, folder)
    )


def normalize_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The 21-column hourly observations of the well-formed responses."""
    return jobs.archive_observations(tables.read_responses(spark, folder), tables.read_gazetteer(spark, folder))


def forward_geocode_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's typed place name matched to a gazetteer place."""
    requests = tables.read_requests(spark, folder).select("request_id", "place_name")
    return geo.forward_geocode(requests, tables.read_gazetteer(spark, folder), "place_name")


def address_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each gazetteer place's 'city' entry, '' when absent."""
    g = tables.read_gazetteer(spark, folder)
    return g.select("place_id", _address_city("address").alias("city"))


def pending_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that no landed response answers, matching on the request parameters."""
    return pending_requests(tables.read_requests(spark, folder), tables.read_responses(spark, folder)).select(
        "request_id", "location_id", "start_date", "end_date"
    )


def fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches for the requested days that have not landed yet, 10,000 a day."""
    return _fetch_plan(tables.read_requests(spark, folder), tables.read_responses(spark, folder), daily_quota=10_000)


def land_archive_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every request answered from a lasting store that starts empty; a second run on the same store fetches nothing new."""
    work = new_work_dir(spark, "store")
    requests = tables.read_requests(spark, folder)
    fetch = from_responses(requests, tables.read_responses(spark, folder))
    first, _ = (land_responses(requests, fetch, os.path.join(work, "responses"), os.path.join(work, f"failed-{run}")) for run in (1, 2))
    return first


def backfill_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The hours that the archive holds and staging lacks, published and streamed into staging; the rows added."""
    return jobs.backfill_missing_hours(
        tables.read_responses(spark, folder), tables.read_gazetteer(spark, folder), tables.read_staging(spark, folder), new_work_dir(spark, "backfill"))


def extract_archive_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Observations from every landed response, exported as CSV and read back."""
    work = new_work_dir(spark, "archive-csv")
    responses = tables.read_responses(spark, folder)
    jobs.keep_malformed(responses, os.path.join(work, "malformed"))
    obs = jobs.archive_observations(responses, tables.read_gazetteer(spark, folder))
    path = os.path.join(work, "observations_csv")
    jobs.export_observations_csv(obs, path)
    return jobs.read_observations_csv(spark, path)


def ingest_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Validated observations published as keyed JSON messages; the published messages."""
    work = new_work_dir(spark, "ingest")
    topic = os.path.join(work, "topic")
    jobs.ingest_archive(
        tables.read_responses(spark, folder), tables.read_gazetteer(spark, folder), topic,
        rejects_dir=os.path.join(work, "rejected"), malformed_dir=os.path.join(work, "malformed"),
    )
    return read_topic_folder(spark, topic).select(F.col("key").cast("string"), F.col("value").cast("string"))


def rejected_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly observations that validation sets aside (a null field), with the failing fields."""
    obs = jobs.archive_observations(tables.read_responses(spark, folder), tables.read_gazetteer(spark, folder))
    flagged = messages.with_null_fields(obs)
    return flagged.where(F.size("errors") > 0).select("location_id", "date_UTC", "date", "errors")


def publish_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """The observation CSV export replayed through validation and published as messages."""
    work = new_work_dir(spark, "csv-publish")
    responses = tables.read_responses(spark, folder)
    jobs.keep_malformed(responses, os.path.join(work, "malformed"))
    obs = jobs.archive_observations(responses, tables.read_gazetteer(spark, folder))
    path = os.path.join(work, "observations_csv")
    jobs.export_observations_csv(obs, path)
    topic = os.path.join(work, "topic")
    jobs.publish_observations(jobs.read_observations_csv(spark, path), topic, os.path.join(work, "rejected"))
    return read_topic_folder(spark, topic).select(F.col("key").cast("string"), F.col("value").cast("string"))


# ---------------------------------------------------------------- posted records

def validate_posted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every post judged valid or not, with the failing fields; rejected posts kept aside."""
    work = new_work_dir(spark, "validate")
    checked = _stored(
        validation.validate_posts(tables.read_posted(spark, folder)).select("post_id", "valid", "errors"),
        os.path.join(work, "validated"),
    )
    # The side output is read from the stored verdicts (two columns, the rejected rows only).
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(os.path.join(work, "rejected"))
    return checked


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Posts counted by outcome and failure reason."""
    return validation.delivery_report(validation.validate_posts(tables.read_posted(spark, folder)))


def produce_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid posts published as keyed JSON messages with their coerced values."""
    work = new_work_dir(spark, "produce")
    checked = validation.validate_posts(tables.read_posted(spark, folder))
    key = F.when(F.col("valid"), message_key_from_text(F.col("date"), F.col("location_id"), any_id=True))
    out = encode_records(checked, ["post_id", "valid", "errors"], key, times_as_text=True).withColumn(
        "value", F.when(F.col("valid"), F.col("value"))
    )
    counted, counts = validation.delivery_counts(out)
    # One pass validates, encodes and stores every post and counts them by
    # outcome and reason; the topic and the rejected side output are read
    # from the stored result.
    stored = _stored(counted, os.path.join(work, "validated"))
    validation.report_from_counts(spark, counts.get).write.mode("overwrite").parquet(os.path.join(work, "report"))
    stored.where(~F.col("valid")).select("post_id", "errors").write.mode("overwrite").parquet(
        os.path.join(work, "rejected")
    )
    sent = stored.where(F.col("valid"))
    publish_to_folder(sent.select("key", "value"), os.path.join(work, "topic"))
    return sent.select("post_id", "key", "value")


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The two time fields of each post that is one JSON object."""
    return validation.parse_post_times(tables.read_posted(spark, folder))


# ---------------------------------------------------------------- topic messages

def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message as a staging row."""
    return messages.decode_messages(tables.read_messages(spark, folder))


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_topic_table(spark, tables.table_path(folder, "topic_messages"))


def stream_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The topic decoded as a stream into the staging table; the staging rows."""
    work = new_work_dir(spark, "stream")
    staging_dir = os.path.join(work, "staging")
    ckpt = os.path.join(work, "progress")
    staging_stream.run_to_end(_topic_stream(spark, folder), staging_stream.folder_writer(staging_dir, ckpt), ckpt)
    return staging_stream.read_staging_folder(spark, staging_dir)


def stream_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The topic decoded as an unbounded stream in append mode; all rows once the topic is consumed."""
    work = new_work_dir(spark, "decode-stream")
    out = os.path.join(work, "decoded")
    ckpt = os.path.join(work, "progress")
    q = (
        staging_stream.stream_decode(_topic_stream(spark, folder))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(staging_schema()).parquet(out)


def stream_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The topic streamed twice with fresh progress into one staging table; its distinct rows."""
    work = new_work_dir(spark, "replay")
    staging_dir = os.path.join(work, "staging")
    for run in ("first", "replay"):
        ckpt = os.path.join(work, f"progress-{run}")
        staging_stream.run_to_end(
            _topic_stream(spark, folder), staging_stream.folder_writer(staging_dir, ckpt), ckpt
        )
    return models.dedup_observations(staging_stream.read_staging_folder(spark, staging_dir))


def console_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Debug consumer: each decoded micro-batch printed, times kept as text; the rows printed."""
    work = new_work_dir(spark, "console")
    out = os.path.join(work, "printed")
    staging_stream.console_stream(_topic_stream(spark, folder), out, os.path.join(work, "progress"))
    schema = T.StructType([T.StructField("key", T.StringType())] + observation_schema("wire").fields)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(out)


def live_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weather kept current from the topic stream, each hour by its latest message."""
    work = new_work_dir(spark, "live-daily")
    daily = live.DailyWeather(spark, os.path.join(work, "table"))
    live.keep_current(_topic_stream(spark, folder), daily.update, os.path.join(work, "progress"))
    return daily.read()


def current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's most recent observation, kept current from the topic stream."""
    work = new_work_dir(spark, "current")
    current = live.CurrentConditions(spark, os.path.join(work, "table"))
    live.keep_current(_topic_stream(spark, folder), current.update, os.path.join(work, "progress"))
    return current.read()


def live_weather_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of hazardous hours at each location, kept current from the topic stream."""
    work = new_work_dir(spark, "alerts")
    alerts = live.WeatherAlerts(spark, os.path.join(work, "table"))
    live.keep_current(_topic_stream(spark, folder), alerts.update, os.path.join(work, "progress"))
    return alerts.read()


def heaviest_rain(spark: SparkSession, folder: str) -> DataFrame:
    """The most rain at each location within 1 to 72 hours, each hour by its latest message."""
    return _heaviest_rain(live.latest_by_hour(tables.read_messages(spark, folder), ["precipitation"]))


def check_request_places(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each archive request's coordinates lie at the place that its typed name means."""
    return geo.check_places(tables.read_table(spark, folder, "fetch_requests"), tables.read_table(spark, folder, "gazetteer"))


# ---------------------------------------------------------------- staging rows

def dedup_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows with exact repeats removed."""
    return models.dedup_observations(tables.read_staging(spark, folder))


def conform_warehouse_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every staging row with the warehouse's names and types."""
    return models.conform_warehouse_schema(tables.read_staging(spark, folder))


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse table rebuilt from the staging table and replaced; its rows."""
    work = new_work_dir(spark, "warehouse")
    db = _run_database(spark, work)
    return jobs.refresh_warehouse(tables.read_staging(spark, folder), f"{db}.weather_staging")


def extract_distinct_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct staging rows exported as CSV and read back."""
    work = new_work_dir(spark, "distinct-csv")
    path = os.path.join(work, "staging_csv")
    write_csv(models.dedup_observations(tables.read_staging(spark, folder)), path)
    return read_csv(spark, path, staging_schema())


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct staging export loaded into the typed warehouse table, replacing it."""
    work = new_work_dir(spark, "load")
    path = os.path.join(work, "staging_csv")
    write_csv(models.dedup_observations(tables.read_staging(spark, folder)), path)
    exported = read_csv(spark, path, staging_schema())
    db = _run_database(spark, work)
    return replace_table(models.conform_warehouse_schema(exported), f"{db}.weather_staging")


def observations_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """All staging rows exported as CSV, replacing the old export, and read back."""
    work = new_work_dir(spark, "roundtrip")
    path = os.path.join(work, "observations_csv")
    write_csv(tables.read_staging(spark, folder), path)
    return read_csv(spark, path, staging_schema())


def message_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored observation's message key as text and as a 64-bit integer."""
    s = tables.read_staging(spark, folder).where(F.col("date").isNotNull() & F.col("location_id").isNotNull())
    keyed = s.select("location_id", "date", message_key(F.col("date"), F.col("location_id")).alias("key_text"))
    return keyed.withColumn("key_number", key_number(F.col("key_text")))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Complete stored observations encoded as keyed JSON messages and appended to the topic folder."""
    work = new_work_dir(spark, "encode")
    topic = os.path.join(work, "topic")
    complete = messages.complete_observations(tables.read_staging(spark, folder))
    publish_to_folder(messages.encode_messages(complete), topic)
    return read_topic_folder(spark, topic).select(F.col("key").cast("string"), F.col("value").cast("string"))


def local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation's local clock from its UTC instant and its own offset."""
    s = tables.read_staging(spark, folder).where(F.col("date_UTC").isNotNull() & F.col("UtcOffsetSeconds").isNotNull())
    return s.select(
        "key", "date_UTC", "UtcOffsetSeconds",
        local_clock(F.col("date_UTC"), F.col("UtcOffsetSeconds")).alias("local_date"),
    )


def select_observation_range(spark: SparkSession, folder: str) -> DataFrame:
    """Observations of February 2024 (local days), every location, temperature and precipitation."""
    return archive.select_observation_range(
        tables.read_staging(spark, folder), RANGE_START, RANGE_END, RANGE_LOCATIONS, RANGE_VARIABLES
    )


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five observations in location then time order."""
    return reshape.preview_rows(tables.read_staging(spark, folder), PREVIEW_SIZE, ["location_id", "date"])


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly 200 observations drawn without replacement, repeatable for the seed."""
    return reshape.sample_rows(tables.read_staging(spark, folder), SAMPLE_SIZE, SAMPLE_SEED)


def city_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct location attributes in the warehouse rows."""
    return models.city_dimension(models.warehouse_rows(tables.read_staging(spark, folder)))


def cities_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension sorted by location_id."""
    return models.cities_sorted(models.warehouse_rows(tables.read_staging(spark, folder)))


def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperature extremes and precipitation per location and local day."""
    return models.daily_weather(models.warehouse_rows(tables.read_staging(spark, folder)))


def weather_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of frost, wet or dry days at each location."""
    return spells.weather_spells(daily_weather(spark, folder))


def fact_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rollup joined with the location dimension."""
    w = models.warehouse_rows(tables.read_staging(spark, folder))
    return models.fact_weather(models.daily_weather(w), models.city_dimension(w))


def _month_fact(spark: SparkSession, folder: str, month: str) -> DataFrame:
    staging = tables.read_staging(spark, folder)
    first, last = models.month_bounds(month)
    lo = F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(last + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    # Only the month's rows feed the rollup (the range reaches the scan); the
    # dimension is built from every row, as in the full fact.
    in_month = staging.where((F.col("date") >= lo) & (F.col("date") < hi))
    daily = models.daily_weather(models.warehouse_rows(in_month))
    cities = models.city_dimension(models.warehouse_rows(staging))
    return models.fact_weather(daily, cities)


def dashboard_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperature range across the chosen locations over the dashboard month."""
    fact = _month_fact(spark, folder, DASHBOARD_MONTH)
    return models.dashboard_temperature(fact, DASHBOARD_MONTH, DASHBOARD_LOCATIONS)


def dashboard_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation per day across the chosen locations over the dashboard month."""
    fact = _month_fact(spark, folder, DASHBOARD_MONTH)
    return models.dashboard_precipitation(fact, DASHBOARD_MONTH, DASHBOARD_LOCATIONS)


def hourly_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and local day of the warehouse rows: hours present, missing and revised."""
    return models.hourly_completeness(models.warehouse_rows(tables.read_staging(spark, folder)))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per location of the topic: messages, redelivered copies and revised keys."""
    return messages.redelivery_report(tables.read_messages(spark, folder))


# A message counts as late when it reaches the topic more than this many hours after its hour.
LATE_AFTER_HOURS = 24.0


def arrival_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per location of the topic: arrival lag of messages after their observation hour."""
    return messages.arrival_lag_report(tables.read_messages(spark, folder), LATE_AFTER_HOURS)


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse refreshed from staging, then the dimension and rollup tables and the fact view."""
    work = new_work_dir(spark, "models")
    db = _run_database(spark, work)
    jobs.refresh_warehouse(tables.read_staging(spark, folder), f"{db}.weather_staging")
    return jobs.build_models(spark, f"{db}.weather_staging", db)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain: responses -> messages -> staging stream -> warehouse -> models; the fact rows."""
    work = new_work_dir(spark, "daily")
    db = _run_database(spark, work)
    return jobs.daily_chain(
        spark, tables.read_responses(spark, folder), tables.read_gazetteer(spark, folder), work, db
    )



def repeat_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The daily chain run twice on the same topic, staging and warehouse, the second time with more responses; what each run left."""
    work = new_work_dir(spark, "repeat")
    db = _run_database(spark, work)
    responses, gazetteer = tables.read_responses(spark, folder), tables.read_gazetteer(spark, folder)
    for run, landed in enumerate([responses.where(F.col("fetched_at") < F.lit(FIRST_RUN_UNTIL)), responses], 1):
        jobs.daily_chain(spark, landed, gazetteer, work, db)
        ledger = jobs.record_run(spark, work, db, run)
    return ledger
