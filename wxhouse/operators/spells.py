"""Spells of weather: runs of consecutive days of one kind at one location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxhouse.functions.values import round_measure

#: Kinds of days by their daily measures; a day can be of several kinds.
KINDS = {"frost": "MinTemperature < 0", "wet": "AccumPrecipitation > 0", "dry": "AccumPrecipitation = 0"}


def weather_spells(daily: DataFrame) -> DataFrame:
    """One row per spell of frost, wet or dry days that cannot be made longer.

    ``daily`` has one row per ``Date`` and ``location_id``; rows without either
    are ignored. A day without a row ends a spell, a single day is one, and a null
    measure gives a day no kind. ``MinTemperature`` is the lowest of the days,
    ``AccumPrecipitation`` their sum.
    """
    kinds = F.array_compact(F.array(*(F.when(F.expr(rule), kind) for kind, rule in KINDS.items())))
    days = daily.where("Date is not null and location_id is not null").select(
        "location_id", "Date", "MinTemperature", "AccumPrecipitation", F.explode(kinds).alias("kind"))
    # Along consecutive days, the date and the row's number grow together, so their difference stays.
    number = F.row_number().over(Window.partitionBy("location_id", "kind").orderBy("Date"))
    spells = days.withColumn("spell", F.date_sub("Date", number)).groupBy("location_id", "kind", "spell").agg(
        F.min("Date").alias("start_date"), F.max("Date").alias("end_date"), F.count("*").cast("int").alias("days"),
        F.min("MinTemperature").alias("MinTemperature"), round_measure(F.sum("AccumPrecipitation")).alias("AccumPrecipitation"))
    return spells.drop("spell")
