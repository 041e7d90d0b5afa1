"""Tables kept current from the stream: any arrival order, batch size and restart gives the batch result."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from wxhouse.functions.jsonfields import decode_records
from wxhouse.operators.messages import encode_messages
from wxhouse.schemas import STAGING_COLUMNS, staging_schema
from wxhouse.sources.tables import read_messages
from wxhouse.sources.topic import publish_to_folder, read_topic_folder, stream_topic_folder
from wxhouse.sources.versions import VersionedTable
from wxhouse.streaming import live


def decoded(messages):
    """All decoded messages, in the order in which they were published."""
    texts = messages.select(F.col("key").cast("string"), F.col("value").cast("string").alias("t"), *live.PUBLISHED)
    found = decode_records(texts, "t", ["key", *live.PUBLISHED]).collect()
    return sorted(found, key=lambda r: [r[c] for c in live.PUBLISHED])


def expected_days(messages):
    hours = {(r["location_id"], r["date"]): r for r in decoded(messages) if r["location_id"] is not None and r["date"] is not None}
    days = {}
    for (location, date), r in hours.items():
        days.setdefault((date.date(), location), []).append(r)
    out = {}
    for key, rows in days.items():
        t, a, p = ([r[c] for r in rows if r[c] is not None and not math.isnan(r[c])] for c in ("temperature_2m", "apparent_temperature", "precipitation"))
        out[key] = (len(rows), max(t, default=None), min(t, default=None), max(a, default=None), min(a, default=None), round(sum(p), 2) if p else None)
    return out


def days(daily):
    return {(r["Date"], r["location_id"]): tuple(r)[2:] for r in daily.read().collect()}


def expected_alerts(messages):
    hours = {(r["location_id"], r["date_UTC"]): r["weather_code"] for r in decoded(messages) if r["location_id"] is not None and r["date_UTC"] is not None}
    hazardous = {k: code for k, code in hours.items() if code in live.HAZARDS}
    hour, out = dt.timedelta(hours=1), []
    for location, start in hazardous:
        if (location, start - hour) not in hazardous:
            codes = []
            while (location, start + len(codes) * hour) in hazardous:
                codes.append(hazardous[location, start + len(codes) * hour])
            out.append((location, start, start + (len(codes) - 1) * hour, len(codes), sorted(set(codes))))
    return sorted(out)


def plain(row):
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)


def expected_current(messages):
    last = {}
    for r in decoded(messages):
        if r["location_id"] is not None and r["date_UTC"] is not None and (r["location_id"] not in last or r["date_UTC"] >= last[r["location_id"]]["date_UTC"]):
            last[r["location_id"]] = r
    return sorted(plain(r[c] for c in STAGING_COLUMNS) for r in last.values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_any_order_and_a_restart_give_the_batch_result(spark, data_root, tmp_path, scale):
    messages = read_messages(spark, os.path.join(data_root, scale))
    topic = str(tmp_path / "topic")
    parts = messages.withColumn("part", F.pmod(F.hash("offset", "partition"), F.lit(4)))
    for run, part in enumerate(["part < 2", "part >= 2"]):
        # The second run makes the tables anew, with the stored rows and the saved progress.
        parts.where(part).drop("part").repartition(2, F.rand(run)).write.mode("append").parquet(topic)
        daily, current = live.DailyWeather(spark, str(tmp_path / "daily")), live.CurrentConditions(spark, str(tmp_path / "current"))
        alerts = live.WeatherAlerts(spark, str(tmp_path / "alerts"))
        for table, progress in ((daily, "daily-progress"), (current, "current-progress"), (alerts, "alerts-progress")):
            live.keep_current(stream_topic_folder(spark, topic, max_files_per_trigger=1), table.update, str(tmp_path / progress))
    assert days(daily) == expected_days(messages)
    assert sorted(plain(r) for r in current.read().collect()) == expected_current(messages)
    assert sorted(map(tuple, alerts.read().collect())) == expected_alerts(messages)
    before = days(daily)
    daily.update(messages.limit(50))  # messages that come again change nothing
    assert days(daily) == before


def test_late_messages_and_revisions(spark, tmp_path):
    # Made-up readings of one location: an hour, its revision, and a late message about an earlier hour.
    columns = "'k' AS key, timestamp'{0}Z' AS date_UTC, {1} AS temperature_2m, 1 AS location_id, cast('{0}' AS timestamp_ntz) AS date"
    topic = str(tmp_path / "topic")
    current, daily = live.CurrentConditions(spark, str(tmp_path / "c")), live.DailyWeather(spark, str(tmp_path / "d"))
    seen = []
    for hour, value in [("2024-01-05 10:00:00", "5D"), ("2024-01-05 10:00:00", "7D"), ("2024-01-05 03:00:00", "9D"), ("2024-01-05 10:00:00", "double(null)")]:
        row = spark.sql("SELECT " + columns.format(hour, value))
        row = row.select(*(F.col(f.name) if f.name in row.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in staging_schema().fields))
        last = read_topic_folder(spark, topic).count() if seen else 0
        publish_to_folder(encode_messages(row), topic)
        new = read_topic_folder(spark, topic).orderBy(F.desc("offset")).limit(1)
        assert read_topic_folder(spark, topic).count() == last + 1
        current.update(new), daily.update(new)
        seen.append((current.read().first()["temperature_2m"], tuple(daily.read().first())[2:4]))
    assert seen == [(5.0, (1, 5.0)), (7.0, (1, 7.0)), (7.0, (2, 9.0)), (None, (2, 9.0))]


def test_revisions_join_split_and_withdraw_alerts(spark, tmp_path):
    # Made-up weather codes around midnight; each message is published after those before it.
    alerts, seen = live.WeatherAlerts(spark, str(tmp_path / "a")), []
    for offset, (date, code) in enumerate([("05 23", 95), ("06 01", 45), ("06 00", 45), ("06 00", 3), ("05 23", 0), ("06 01", 1)]):
        value = f'{{"date_UTC": "2024-01-{date}:00:00+00:00", "weather_code": {code}, "location_id": 1}}'
        alerts.update(spark.createDataFrame(
            [(b"k", value.encode(), "t", 0, offset, dt.datetime(2024, 2, 1))], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"))
        seen.append(sorted((r["hours"], r["weather_codes"]) for r in alerts.read().collect()))
    assert seen == [[(1, [95])], [(1, [45]), (1, [95])], [(3, [45, 95])], [(1, [45]), (1, [95])], [(1, [45])], []]


def test_unfinished_writes_do_not_count(spark, tmp_path):
    path = str(tmp_path / "t")
    table = VersionedTable(spark, path, "id int, v int", "id")
    for v in range(4):
        table.replace(spark.createDataFrame([(v % 2, v), (5, v)], "id int, v int"))
    spark.createDataFrame([(5, 99)], "v int, id int").write.parquet(f"{path}/version-0000000009/_part=5")
    for found in (table, VersionedTable(spark, path, "id int, v int", "id")):
        assert sorted(map(tuple, found.read().collect())) == [(0, 2), (1, 3), (5, 3)]
        assert found.read(["0"]).count() == 1 and found.read(["7"]).count() == 0
