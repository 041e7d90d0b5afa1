"""Daily batches: every message is in the topic once, wherever a run was stopped."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wxhouse.operators.archive import normalize_observations, with_shape_check
from wxhouse.operators.geo import reverse_geocode
from wxhouse.operators.messages import with_null_fields
from wxhouse.plans import jobs
from wxhouse.plans.batches import batch_report, fetch_day, not_yet_sent, publish_daily_batches
from wxhouse.sources import tables
from wxhouse.sources.topic import publish_to_folder, read_topic_folder


def pairs(topic):
    return Counter((bytes(r[0]), bytes(r[1])) for r in topic.select("key", "value").collect())


@pytest.mark.parametrize("stop_at, share", [(0, 0), (1, 3)])
def test_a_stopped_run_goes_on(spark, data_root, tmp_path, stop_at, share):
    folder, work = os.path.join(data_root, "odd"), str(tmp_path / "work")
    # A few days are enough; some responses come twice.
    responses = tables.read_responses(spark, folder).where(F.dayofmonth("fetched_at") % 5 == 0)
    responses, gazetteer = responses.unionByName(responses.where("location_id % 2 = 0")), tables.read_gazetteer(spark, folder)
    calls = []

    def stopping(messages, topic_dir, **options):  # made up: writes ``share`` tenths of a batch, then fails
        whole = len(calls) != stop_at
        calls.append(topic_dir)
        publish_to_folder(messages if whole else messages.where(F.pmod(F.hash("key"), F.lit(10)) < share), topic_dir, **options)
        if not whole:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        publish_daily_batches(responses, gazetteer, work, stopping)
    publish_daily_batches(responses, gazetteer, work)
    jobs.ingest_archive(responses, gazetteer, str(tmp_path / "at-once"))
    topic = read_topic_folder(spark, f"{work}/topic")
    assert pairs(topic) == pairs(read_topic_folder(spark, str(tmp_path / "at-once")))
    assert topic.count() == topic.select("offset").distinct().count()

    own = responses.withColumn("batch_date", fetch_day())
    places = reverse_geocode(own.select("location_id", "latitude", "longitude"), gazetteer)
    hours = with_null_fields(normalize_observations(own, places, keep=["batch_date"])).select("batch_date", F.size("errors") > 0).collect()
    flawed = with_shape_check(own).select("batch_date", F.size("bad_variables") > 0).collect()
    expected = {day: (n, flawed.count((day, True)), hours.count((day, True)), hours.count((day, False))) for day, n in Counter(r[0] for r in flawed).items()}
    assert {r[0]: tuple(r)[1:] for r in batch_report(responses, work).collect()} == expected

    # A further run has nothing to do.
    publish_daily_batches(responses, gazetteer, work, stopping)
    assert len(calls) == stop_at + 1


def test_no_responses(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    none, gazetteer = tables.read_responses(spark, folder).where("false"), tables.read_gazetteer(spark, folder)
    publish_daily_batches(none, gazetteer, str(tmp_path))
    assert not os.listdir(tmp_path)
    # A batch that was begun cannot be left out.
    spark.createDataFrame([(dt.date(2024, 4, 1), 0, None, None)], "batch_date date, first_offset bigint, next_offset bigint, attempt string").write.parquet(str(tmp_path / "batches"))
    with pytest.raises(ValueError, match="2024-04-01"):
        publish_daily_batches(none, gazetteer, str(tmp_path))


def test_copies_are_counted(spark):
    wanted = spark.createDataFrame([("a", "1")] * 3 + [("a", "2"), ("b", "1")], "key string, value string")
    sent = spark.createDataFrame([("a", "1"), ("b", "1")], "key string, value string")
    assert Counter(map(tuple, not_yet_sent(wanted, sent).collect())) == {("a", "1"): 2, ("a", "2"): 1}
