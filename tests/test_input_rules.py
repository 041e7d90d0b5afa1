"""Rules for text that is almost right, topics stored as folders, and fair samples."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wxhouse.functions.jsonfields import decode_records, parse_body, validate_records
from wxhouse.functions.keys import key_number, message_key_from_text
from wxhouse.functions.timefns import parse_local_text, parse_utc_text
from wxhouse.operators.reshape import sample_rows
from wxhouse.plans import queries
from wxhouse.sources.csvfiles import read_csv, write_csv
from wxhouse.sources.topic import publish_to_folder, read_topic_folder

# Made-up bodies: each is close to one JSON object but is none.
NOT_ONE_OBJECT = [
    '{"city":"a"} xyz', '{"city":"a"}{"city":"b"}', '{"city":"a"},{"city":"b"}', "{'city':'a'}", '{"city":"a"}}',
    '{"city":"a"', '[{"city":"a"}]', '{"city":"a"},"x":1', "null", "", None,
    '{"a":1}],"end":true} junk', '{"a":1}],"items":[{"a":2}', '{"a":1}] junk', '{"a":1},', ',{"a":1}',
]


@pytest.mark.parametrize("text", NOT_ONE_OBJECT)
def test_text_that_is_not_one_object_has_no_fields(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert validate_records(df, "t", []).first()["errors"] == ["body"]
    assert set(decode_records(df, "t", []).first()) == {None}
    assert df.select(parse_body("t")).first()[0] is None


def test_only_top_level_fields_count(spark):
    # Made-up body whose nested object repeats two field names.
    text = '{"extra":{"city":5,"temperature_2m":"NaN"},"city":7.00,"temperature_2m":NaN}'
    row = decode_records(spark.createDataFrame([(text,)], "t string"), "t", []).first()
    assert row["city"] == "7.00" and str(row["temperature_2m"]) == "nan"


def test_final_line_break_is_not_part_of_a_value(spark):
    row = spark.range(1).select(
        key_number(F.lit("20240101000000001\n")), parse_local_text(F.lit("2024-01-01 00:00:00\n")),
        parse_utc_text(F.lit("2024-01-01 00:00:00+00:00\n"))).first()
    assert list(row) == [None, None, None]


def test_large_location_id_gives_a_longer_key_where_allowed(spark):
    key = message_key_from_text(F.lit("2024-01-01 00:00:00"), F.lit(100000), any_id=True)
    assert spark.range(1).select(key).first()[0] == "20240101000000100000"


def test_csv_keeps_text_that_looks_like_the_null_marker(spark, tmp_path):
    values = ["\\N", "\\", "\\\\N", "", None, "a"]
    write_csv(spark.createDataFrame([(v,) for v in values], "v string"), str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), spark.createDataFrame([], "v string").schema)
    assert Counter(r["v"] for r in back.collect()) == Counter(values)


def test_sample_gives_copies_their_own_chances(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "v string").cache()
    drawn = Counter(sample_rows(df, 1, seed).first()["v"] for seed in range(60))
    assert drawn["a"] > drawn["b"] > 5
    assert Counter(r["v"] for r in sample_rows(df, 9).collect()) == {"a": 2, "b": 1}


def test_streams_read_a_topic_stored_as_part_files(spark, data_root, tmp_path):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "topic_messages.parquet"))
    source.repartition(3).write.parquet(str(tmp_path / "topic_messages.parquet"))
    assert queries.stream_decode(spark, str(tmp_path)).count() == source.count()


def test_offsets_continue_over_publishes(spark, tmp_path):
    messages = spark.createDataFrame([("k", str(i)) for i in range(20)], "key string, value string")
    for _ in range(2):
        publish_to_folder(messages, str(tmp_path / "topic"))
    assert read_topic_folder(spark, str(tmp_path / "topic")).select("partition", "offset").distinct().count() == 40
