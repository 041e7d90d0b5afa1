"""Tables kept current from the message stream, micro-batch by micro-batch.

Each table keeps, beside its values, when the message behind them was published.
A batch is first reduced to its own latest messages and then merged with the
stored ones, so neither the size of the batches nor the order of arrival matters,
and a batch that runs again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxhouse.functions.jsonfields import decode_records
from wxhouse.functions.timefns import local_date
from wxhouse.functions.values import nan_to_null
from wxhouse.operators.models import DAILY_MEASURES, daily_weather
from wxhouse.schemas import STAGING_COLUMNS, staging_schema
from wxhouse.sources.versions import VersionedTable

#: Of two messages, the one that is later in this order was published last.
PUBLISHED = ["timestamp", "partition", "offset", "topic"]
_PUBLISHED_TYPE = "struct<timestamp:timestamp,partition:int,offset:bigint,topic:string>"
_READINGS = ["temperature_2m", "apparent_temperature", "precipitation"]


def _decoded(messages: DataFrame) -> DataFrame:
    """Staging rows with ``published``, by which messages are ordered."""
    texts = messages.select(F.col("key").cast("string"), F.col("value").cast("string").alias("_text"), F.struct(*PUBLISHED).alias("published"))
    return decode_records(texts, "_text", ["key", "published"])


def _latest(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Of the rows with equal ``keys``, the whole row that is last by ``order``."""
    rest = [c for c in rows.columns if c not in keys]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_last"))
    return last.select(*keys, "_last.*").select(rows.columns)


def latest_by_hour(messages: DataFrame, columns: list[str]) -> DataFrame:
    """``location_id``, ``date_UTC`` and ``columns`` of the last published message for each hour of a location."""
    rows = _decoded(messages).where("location_id is not null and date_UTC is not null").select("location_id", "date_UTC", *columns, "published")
    return _latest(rows, ["location_id", "date_UTC"], "published").drop("published")


class DailyWeather:
    """Daily weather in which every hour counts once, by its last published message.

    The hours and the daily rows are stored by day. A batch rewrites the days that
    its messages are about, however late they come, and reads no other day.
    """

    def __init__(self, spark: SparkSession, path: str):
        readings = ", ".join(f"{c} double" for c in _READINGS)
        self.hours = VersionedTable(spark, f"{path}/hours", f"location_id int, date timestamp_ntz, local_day date, {readings}, published {_PUBLISHED_TYPE}", "local_day")
        measures = ", ".join(f"{c} double" for c in DAILY_MEASURES)
        self.days = VersionedTable(spark, f"{path}/days", f"Date date, location_id int, hours bigint, {measures}", "Date")

    def update(self, messages: DataFrame) -> None:
        """Merge a batch of messages; those without a location or a local time are ignored."""
        readings = [nan_to_null(F.col(c)).alias(c) for c in _READINGS]
        rows = _decoded(messages).where("location_id is not null and date is not null").select(
            "location_id", "date", local_date(F.col("date")).alias("local_day"), *readings, "published")
        keys = ["location_id", "date", "local_day"]
        batch = _latest(rows, keys, "published").persist()
        dates = [r[0] for r in batch.select(F.col("local_day").cast("string")).distinct().collect()]
        if dates:
            self.hours.replace(_latest(self.hours.read(dates).unionByName(batch), keys, "published"))
            daily = daily_weather(self.hours.read(dates), F.count("*").alias("hours"))
            self.days.replace(daily.select("Date", "location_id", "hours", *DAILY_MEASURES))
        batch.unpersist()

    def read(self) -> DataFrame:
        return self.days.read()


class CurrentConditions:
    """Each location's most recent observation, as one whole message; replaced as a whole with each batch."""

    def __init__(self, spark: SparkSession, path: str):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in staging_schema().fields)
        self.table = VersionedTable(spark, path, f"{columns}, latest struct<date_UTC:timestamp,published:{_PUBLISHED_TYPE}>")

    def update(self, messages: DataFrame) -> None:
        """Merge a batch of messages; those without a location or an instant are ignored."""
        rows = _decoded(messages).where("location_id is not null and date_UTC is not null").select(
            *STAGING_COLUMNS, F.struct("date_UTC", "published").alias("latest"))
        batch = _latest(rows, ["location_id"], "latest")
        self.table.replace(_latest(self.table.read().unionByName(batch), ["location_id"], "latest"))

    def read(self) -> DataFrame:
        return self.table.read().select(*STAGING_COLUMNS)


#: Weather codes that call for an alert: fog, freezing drizzle and rain, heavy rain and snow, thunderstorms.
HAZARDS = [45, 48, 56, 57, 65, 66, 67, 75, 82, 86, 95, 96, 99]


def joined_alerts(pieces: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Alerts made of all ``pieces`` that follow each other by exactly one hour at one location, and are equal in ``within``."""
    # Hours on different minutes, such as :00 and :15, never follow each other.
    pieces = pieces.withColumn("minute", F.expr("pmod(unix_micros(start_UTC), 3600000000)"))
    by_time = Window.partitionBy("location_id", "minute", *within).orderBy("start_UTC")
    follows = F.col("start_UTC") == F.lag("last_UTC").over(by_time) + F.expr("INTERVAL 1 HOUR")
    numbered = pieces.withColumn("first", F.when(follows, 0).otherwise(1)).withColumn("alert", F.sum("first").over(by_time))
    return numbered.groupBy("location_id", "minute", "alert", *within).agg(
        F.min("start_UTC").alias("start_UTC"), F.max("last_UTC").alias("last_UTC"), F.sum("hours").cast("int").alias("hours"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("weather_codes")))).alias("weather_codes")).drop("minute", "alert")


class WeatherAlerts:
    """Runs of hazardous hours at each location, every hour by its last published message.

    Hours and alerts are stored by UTC day, and an alert that passes midnight in
    pieces. A batch rewrites the days that its messages are about; reading joins the
    pieces. A revised reading can so join, split or withdraw alerts.
    """

    def __init__(self, spark: SparkSession, path: str, hazards: list[int] = HAZARDS):
        self.hazards = hazards
        self.hours = VersionedTable(spark, f"{path}/hours", f"location_id int, date_UTC timestamp, day date, weather_code int, published {_PUBLISHED_TYPE}", "day")
        self.pieces = VersionedTable(spark, f"{path}/alerts", "location_id int, start_UTC timestamp, last_UTC timestamp, hours int, weather_codes array<int>, day date", "day")

    def update(self, messages: DataFrame) -> None:
        """Merge a batch of messages; those without a location or an instant are ignored."""
        day = F.expr("date_from_unix_date(cast(floor(unix_seconds(date_UTC) / 86400) as int))")
        rows = _decoded(messages).where("location_id is not null and date_UTC is not null").select(
            "location_id", "date_UTC", day.alias("day"), "weather_code", "published")
        keys = ["location_id", "date_UTC", "day"]
        batch = _latest(rows, keys, "published").persist()
        days = batch.select("day").distinct()
        dates = [r[0] for r in days.select(F.col("day").cast("string")).collect()]
        if dates:
            self.hours.replace(_latest(self.hours.read(dates).unionByName(batch), keys, "published"))
            hazardous = self.hours.read(dates).where(F.col("weather_code").isin(self.hazards)).select(
                "location_id", F.col("date_UTC").alias("start_UTC"), F.col("date_UTC").alias("last_UTC"), F.lit(1).alias("hours"), F.array("weather_code").alias("weather_codes"), "day")
            pieces = joined_alerts(hazardous, ("day",))
            # A row without a location stands for each day, so that a day whose alerts are all withdrawn is replaced too.
            self.pieces.replace(pieces.unionByName(days, allowMissingColumns=True))
        batch.unpersist()

    def read(self) -> DataFrame:
        return joined_alerts(self.pieces.read().where("location_id is not null").drop("day"))


def keep_current(messages: DataFrame, update: Callable[[DataFrame], None], checkpoint_dir: str) -> None:
    """Merge all messages that the stream has and the saved progress lacks, then stop."""
    (
        messages.writeStream.foreachBatch(lambda batch, _: update(batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
