"""Tokens, packing, benchmark overlap, personal data, language and toxicity on small made-up rows."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxhouse.llm import language_id, toxicity
from wxhouse.llm.decontamination import benchmark_overlap
from wxhouse.llm.packing import fewest_bins, packed_sequences
from wxhouse.llm.personal_data import personal_data, redacted
from wxhouse.llm.revisits import canonical_url, resolve_revisits
from wxhouse.llm.token_counts import token_counts

ODD = [None, "", " ", "a  b\n c ", "▁x ▁", "<|endoftext|> a</s>", "\0é\U0001F600", "word " * 5000, "a" * 5000, "it's 12½ \x1c!"]


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")


def test_token_counts_equal_the_library(spark, tokenizers_dir):
    import sentencepiece

    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(frame(spark, ODD), path).collect()}
    assert got == {i: (len((t or "").encode()), len(plain.encode(t or ""))) for i, t in enumerate(ODD)}


def test_a_very_long_run_of_spaces_is_packed(spark, tokenizers_dir):
    pieces = packed_sequences(frame(spark, [" " * 1_000_000 + "a"]), os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    assert pieces.agg(F.sum("length")).first()[0] == 1_000_001


def test_packed_pieces_restore_all_ids(spark, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in enumerate(ODD)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed_sequences(frame(spark, ODD), path, length=64).collect():
        assert zlib.crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, own in pieces.items():
        own.sort()
        assert [p for p, *_ in own] == list(range(len(own))) and all(n == 64 for *_, n in own[1:])
        assert [s for _, s, _ in own] == [0, *np.cumsum([n for *_, n in own])[:-1]] and sum(n for *_, n in own) == len(ids[i])
    assert set(pieces) == set(ids)
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 64


def test_bins_are_fewest_on_small_cases():
    def least(items, room):
        best = len(items)

        def place(i, bins):
            nonlocal best
            if len(bins) >= best:
                return
            if i == len(items):
                best = len(bins)
                return
            for k in range(len(bins)):
                if bins[k] + items[i] <= room:
                    place(i + 1, [*bins[:k], bins[k] + items[i], *bins[k + 1 :]])
            place(i + 1, [*bins, items[i]])

        place(0, [])
        return best

    draw = random.Random(4)
    for _ in range(150):
        items = sorted((draw.randint(1, 20) for _ in range(draw.randint(0, 8))), reverse=True)
        bins = fewest_bins([items.count(n) for n in range(21)], 20)
        assert sorted((n for b in bins for n in b), reverse=True) == items and len(bins) == least(items, 20)


def test_benchmark_overlap_maps_to_the_text(spark):
    items = spark.createDataFrame([(1, "Alpha beta, gamma delta"), (2, "é one"), (3, None), (4, "..."), (None, "zeta eta theta")], "item_id int, text string")
    texts = ["x ALPHA-beta gamma. y", "Gamma delta é: one", None, "", "zeta eta theta", "alpha beta " * 3000]
    rows = {r["doc_id"]: r for r in benchmark_overlap(frame(spark, texts), items, width=3).collect()}
    assert [(r["n_words"], r["n_hit"], r["hit_items"]) for _, r in sorted(rows.items())] == [
        (5, 3, ["1"]), (4, 2, ["2"]), (0, 0, []), (0, 0, []), (3, 3, []), (6000, 0, [])]
    assert [texts[0][s["start"] : s["end"]] for s in rows[0]["hit_spans"]] == ["ALPHA-beta gamma"]


def test_personal_data_is_found_checked_and_redacted(spark):
    # Made-up addresses and numbers; the card and account numbers are published test values.
    texts = ["a@b.c_d@e.f.g..h", "4111 1111 1111 1111", "4111111111111112", "IBAN GB82 WEST 1234 5698 7654 32", "call 222-333-4444", "see 222-333-4444", "é +1 (222) 333-4444, 1.2.3.256 1.2.3.4", None, "", "1 " * 20000, "a@b" + ".c" * 9000]
    found = personal_data(frame(spark, texts))
    rows = {r["doc_id"]: r for r in found.select("doc_id", "personal_data", redacted(F.col("text"), F.col("personal_data")).alias("clean")).collect()}
    assert [rows[i]["clean"] for i in range(9)] == ["<EMAIL><EMAIL>..h", "<CARD>", texts[2], "IBAN <IBAN>", "call <LOCAL_PHONE>", texts[5], "é <PHONE>, 1.2.3.256 <IP>", None, ""]
    assert rows[9]["personal_data"] == [] and rows[10]["clean"] == "<EMAIL>"


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    parts = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["да", "не", "ко"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30))
    rows = [(lang, text(lang)) for lang in parts for _ in range(60)]
    model = language_id.train(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))
    tests = [(lang, text(lang)) for lang in parts for _ in range(20)] + [("und", None), ("und", ""), ("und", "12 .")]
    got = language_id.with_language(spark.createDataFrame(tests, "lang string, text string"), model).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in got)
    assert language_id.train(spark.createDataFrame([], "lang string, text string")).languages == []


def test_severity_follows_the_grades(spark):
    # Made-up words stand for mild and severe language.
    draw = random.Random(2)
    text = lambda grade: " ".join([f"w{draw.randrange(500)}" for _ in range(40)] + [["", "drat", "blast"][grade]] * (grade > 0))
    model = toxicity.train(spark.createDataFrame([(g, text(g)) for g in (0, 0, 1, 2) for _ in range(150)], "severity int, text string"))
    got = toxicity.with_severity(spark.createDataFrame([(g, text(g)) for g in (0, 1, 2) for _ in range(30)] + [(0, None), (0, "")], "grade int, text string"), model).collect()
    means = [np.mean([r["severity"] for r in got if r["grade"] == g]) for g in range(3)]
    assert means[0] < 0.4 < means[1] < means[2] and all(r["toxic"] == (r["grade"] > 0) for r in got)


def test_revisits_take_the_latest_earlier_response(spark):
    day = "2024-01-%02d 00:00:00"
    rows = [
        (1, "http://www.Site.org/a/?utm_source=x&b=2&a=1", day % 1, "response", {"etag": "1", "content-length": "9"}, "old"),
        (2, "https://site.org:443/a?a=1&b=2#top", day % 3, "response", {"etag": "2", "content-length": "8"}, "new"),
        (3, "site.org/a?b=2&a=1", day % 2, "revisit", {"etag": "1", "content-length": "0", "date": "d"}, None),
        (4, "site.org/a?b=2&a=1", day % 9, "revisit", {"etag": "1"}, None),
        (5, "site.org/b", day % 9, "revisit", {"etag": "1"}, None), (6, None, None, "revisit", None, None),
        (7, "site.org/a?b=2&a=1", day % 9, "revisit", {"x": "1"}, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at string, kind string, headers map<string,string>, payload string").withColumn("captured_at", F.to_timestamp("captured_at"))
    got = {r["record_id"]: r for r in resolve_revisits(table).collect()}
    assert {i: (r["response_id"], r["outcome"], r["payload"]) for i, r in got.items()} == {
        3: (1, "resolved", "old"), 4: (2, "changed", None), 5: (None, "missing", None), 6: (None, "missing", None), 7: (2, "unchecked", None)}
    assert got[3]["headers"] == {"etag": "1", "content-length": "9", "date": "d"}
    assert table.select(canonical_url(F.col("url"))).distinct().count() == 3
