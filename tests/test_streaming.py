"""The staging stream: stop after some micro-batches, resume from saved progress, replay with fresh progress."""

import datetime as dt
import time
from collections import Counter

from tests.compare import rows
from wxhouse.operators.messages import decode_messages, encode_messages
from wxhouse.operators.models import dedup_observations
from wxhouse.schemas import STAGING_COLUMNS, staging_schema
from wxhouse.sources.topic import publish_to_folder, read_topic_folder, stream_topic_folder
from wxhouse.streaming import staging as staging_stream

UTC = dt.timezone.utc


def _observations(spark, n):
    # Made-up hourly observations for two locations.
    out = []
    for i in range(n):
        utc = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=i)
        local = dt.datetime(2024, 1, 1, 9) + dt.timedelta(hours=i)
        values = {c: None for c in STAGING_COLUMNS}
        values.update({
            "date_UTC": utc, "date": local, "temperature_2m": float(i % 7), "relative_humidity_2m": 50.0,
            "dew_point_2m": 1.0, "apparent_temperature": 0.5, "precipitation": float("nan") if i % 5 == 0 else 0.0,
            "weather_code": 3, "wind_speed_10m": 1.0, "wind_speed_100m": 2.0, "wind_direction_10m": 10.0,
            "wind_direction_100m": 20.0, "is_day": 1, "sunshine_duration": 0.0, "location_id": 1 + i % 2,
            "latitude": 35.0, "longitude": 139.0, "elevation": 5.0, "city": "" if i % 3 == 0 else "Town",
            "timezone": "JST", "UtcOffsetSeconds": 32400,
        })
        out.append([values[c] for c in STAGING_COLUMNS])
    return spark.createDataFrame(out, staging_schema())


def _topic(spark, tmp_path, files=5):
    topic = str(tmp_path / "topic")
    obs = _observations(spark, 60)
    for k in range(files):
        publish_to_folder(encode_messages(obs.where(f"hour(date) % {files} = {k}")).coalesce(1), topic)
    return topic


def test_stop_and_resume_loses_nothing(spark, tmp_path):
    topic = _topic(spark, tmp_path)
    staging_dir, progress = str(tmp_path / "staging"), str(tmp_path / "progress")
    writer = staging_stream.folder_writer(staging_dir, progress)
    done = staging_stream.run_some_batches(stream_topic_folder(spark, topic, max_files_per_trigger=1), writer, progress, 2)
    assert done >= 2
    staging_stream.run_to_end(stream_topic_folder(spark, topic, max_files_per_trigger=1), writer, progress)
    got = Counter(rows(dedup_observations(staging_stream.read_staging_folder(spark, staging_dir)).toArrow()))
    expected = Counter(rows(decode_messages(read_topic_folder(spark, topic)).toArrow()))
    assert got == expected and sum(expected.values()) == 60


def test_stops_between_batches_that_outlast_the_trigger_interval(spark, tmp_path):
    topic = _topic(spark, tmp_path, files=8)
    staging_dir, progress = str(tmp_path / "staging"), str(tmp_path / "progress")
    writer = staging_stream.folder_writer(staging_dir, progress)

    def slow_writer(batch, batch_id):
        time.sleep(0.5)
        writer(batch, batch_id)

    stream = stream_topic_folder(spark, topic, max_files_per_trigger=1)
    staging_stream.run_some_batches(stream, slow_writer, progress, 2, trigger_interval="100 milliseconds")
    assert 2 <= len(list((tmp_path / "progress" / "commits").glob("[0-9]*"))) <= 4
    staging_stream.run_to_end(stream, writer, progress)
    assert dedup_observations(staging_stream.read_staging_folder(spark, staging_dir)).count() == 60


def test_replay_with_fresh_progress_appends_again_and_dedup_restores(spark, tmp_path):
    topic = _topic(spark, tmp_path, files=2)
    staging_dir = str(tmp_path / "staging")
    for run in ("a", "b"):
        progress = str(tmp_path / f"progress-{run}")
        staging_stream.run_to_end(stream_topic_folder(spark, topic), staging_stream.folder_writer(staging_dir, progress), progress)
    staged = staging_stream.read_staging_folder(spark, staging_dir)
    assert staged.count() == 120
    assert dedup_observations(staged).count() == 60
