import os
from collections import Counter

import pyarrow.parquet as pq

from tests.compare import rows
from wxhouse import chain
from wxhouse.__main__ import main, query_names
from wxhouse.streaming.staging import read_staging_folder


def test_lists_every_query(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "fact_weather" in out and "daily_refresh" in out and out == query_names()


def test_runs_a_query_and_stores_it(spark, data_root, tmp_path):
    out = str(tmp_path / "fact")
    assert main(["fact_weather", "--tables", os.path.join(data_root, "sf0.01"), "--output", out]) == 0
    table = pq.read_table(out)
    assert table.num_rows > 0 and table.column_names[:2] == ["Date", "location_id"]


def test_the_chain_runs_again_on_the_same_folders(spark, data_root, tmp_path):
    tables, work = os.path.join(data_root, "sf0.001"), str(tmp_path / "work")
    options = ["--work", work, "--database", "lasting"]
    chain.main(["all", "--tables", tables, *options])
    first = Counter(rows(spark.table("lasting.fact_weather").toArrow()))
    sent = spark.read.parquet(f"{work}/topic").count()
    for step in chain.STEPS:
        chain.main([step, "--tables", tables, *options])
    topic = spark.read.parquet(f"{work}/topic")
    assert first and Counter(rows(spark.table("lasting.fact_weather").toArrow())) == first
    assert topic.count() == 2 * sent == topic.select("partition", "offset").distinct().count()
    assert read_staging_folder(spark, f"{work}/staging").count() == 2 * sent
