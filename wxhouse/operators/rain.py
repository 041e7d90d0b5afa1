"""The heaviest rain within windows of several lengths."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxhouse.functions.values import round_measure

WINDOW_HOURS = (1, 3, 6, 12, 24, 72)


def heaviest_rain(hours: DataFrame, window_hours: Iterable[int] = WINDOW_HOURS) -> DataFrame:
    """For each location and window length, the window with the most precipitation.

    ``hours`` has one row per ``location_id`` and ``date_UTC``, with
    ``precipitation``. A window starts at one of these hours and holds those up to,
    but not including, its length later; gaps add nothing. Totals have 2 places;
    of equal ones the earliest counts. Rows with a null or NaN reading are left out.
    """
    known = hours.where("precipitation is not null and not isnan(precipitation)")
    along = Window.partitionBy("location_id").orderBy(F.unix_micros("date_UTC"))
    totals = [
        F.struct(F.lit(h).alias("window_hours"), round_measure(F.sum("precipitation").over(along.rangeBetween(0, h * 3_600_000_000 - 1))).alias("total"))
        for h in window_hours
    ]
    windows = known.select("location_id", "date_UTC", F.array(*totals).alias("totals")).select("location_id", "date_UTC", F.inline("totals"))
    best = windows.groupBy("location_id", "window_hours").agg(F.min(F.struct((-F.col("total")).alias("less"), F.col("date_UTC").alias("start_UTC"))).alias("best"))
    return best.select("location_id", "window_hours", "best.start_UTC", (F.lit(0.0) - F.col("best.less")).alias("precipitation"))
