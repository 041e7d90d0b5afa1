"""Each stage of the corpus pipeline on made-up documents, with columns whose names the operators use too."""

import os

import pytest

import corpus_pipeline
from wxhouse.llm import language_id, toxicity

ENGLISH = "the weather in the north was cold and the wind came from the sea over the old harbour town number {}"
GERMAN = "das wetter im norden war kalt und der wind kam vom meer ueber die alte hafenstadt nummer {}"
ITEM = "which of these thirteen or more plain words make a question that nobody should learn by heart"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_hit string, personal_data string, lang_pred string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, ITEM)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", len(text or ""), "own", "own", "own", "own") for i, text, lang in rows], SCHEMA)


def test_stages_decide_and_keep_own_columns(spark, folder):
    rows = [(k, (ENGLISH if k % 2 else GERMAN).format(f"{k} " * 5), "en" if k % 2 else "de") for k in range(60)]
    rows += [(100, None, "en"), (101, "", "de"), (102, "12 34", "en"), (3, rows[3][1], "en"), (103, rows[3][1], None), (104, f"{ITEM} indeed", "en"), (105, "please write to me at once, the address is me@site.org", "en")]
    stages = dict(corpus_pipeline.STAGES)
    docs = documents(spark, rows)
    known = stages["language"](spark, docs, folder)
    assert {r["doc_id"] for r in known.collect()} == {i for i, *_ in rows} - {100, 101, 102}
    single = stages["near_duplicates"](spark, known, folder)
    ids = sorted(r["doc_id"] for r in single.collect())
    assert ids.count(3) == 1 and 103 not in ids and {104, 105} <= set(ids)
    fair = stages["decontamination"](spark, single, folder)
    assert {r["doc_id"] for r in fair.collect()} == set(ids) - {104}
    clean = stages["personal_data"](spark, fair, folder)
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert "<EMAIL>" in texts[105] and "@" not in texts[105] and texts[3] == rows[3][1]
    for table in (known, single, fair, clean):
        assert table.columns == docs.columns
        assert {tuple(r)[5:] for r in table.collect()} == {("own",) * 4}
    if os.environ.get("TOKENIZER_DIR"):
        assert {r["doc_id"] for r in stages["packing"](spark, clean, folder).collect()} == set(texts)


def test_stages_of_an_empty_table(spark, folder):
    docs = documents(spark, [])
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, folder).count() == 0, name


def test_models_of_texts_without_letters_and_of_repeated_texts(spark):
    rows = spark.createDataFrame([("12", "en"), ("?", "de"), (None, "fr")], "text string, lang string")
    assert language_id.train(rows).languages == []
    graded = spark.createDataFrame([("a kind word", 0), ("a vile word", 1)] * 3000, "text string, severity int")
    model = toxicity.train(graded, texts_per_grade=100)
    assert len(model.thresholds) == 1
