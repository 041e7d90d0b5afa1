"""Ranked lexical search and hard negatives against brute force on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wxhouse.llm import hard_negatives as hard_negatives_module
from wxhouse.llm import lexical_search
from wxhouse.llm.lexical_search import ranked_matches

TERM = "[0-9A-Za-z\x80-\U0010ffff]+"


def term_list(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]


def brute_ranking(documents, items, k):
    """(item, rank, document, score) of the best ``k`` documents of each item."""
    own = [(i, Counter(term_list(t))) for i, t in documents if i is not None]
    count, total = sum(1 for _, c in own if c), sum(sum(c.values()) for _, c in own)
    df = Counter(t for _, c in own for t in c)
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(term_list(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for i, c in own:
            m = 50 + 50 * sum(c.values()) * count // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def made_up_corpus():
    """Documents from few words, with ties, repeated rows, and empty, null, long and unusual texts; and items."""
    draw = random.Random(8)
    word = lambda: draw.choice(["the", "The", "a", "é", "Éa", "x1", "12", *(f"w{draw.randrange(60)}" for _ in range(9))])
    documents = [(i, draw.choice([" ", ", ", "\n", "\0"]).join(word() for _ in range(draw.randrange(1, 60)))) for i in range(300)]
    documents += [(400, None), (401, ""), (402, "?!"), (None, "w1 w2"), (403, "w1 " * 40_000), (404, "w5 w6"), (404, "w5 w6"), (405, "w5 w6"), (406, "zz\U0001F600")]
    items = [(i, " ".join(word() for _ in range(12))) for i in range(15)]
    return documents, items + [(20, None), (21, "nowhere"), (22, "w5,W5"), (22, "w6"), (None, "w1"), (23, "The é ÉA"), (23, "The é ÉA")]


def test_ranking_equals_brute_force(spark, monkeypatch):
    documents, items = made_up_corpus()
    expected = brute_ranking(documents, items, 7)
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in documents], "doc_id long, text string, score int, item_id string").repartition(4)
    asked = spark.createDataFrame(items, "item_id int, text string")
    assert sorted(map(tuple, ranked_matches(docs, asked, 7).collect())) == expected
    monkeypatch.setattr(lexical_search, "AUTOMATON_BYTES", 700)  # so that there are several blocks of items
    assert sorted(map(tuple, ranked_matches(docs, asked, 7).collect())) == expected


def test_scores_added_in_parts_keep_the_best():
    best = lexical_search._Best(2, 3)
    draw = random.Random(1)
    rows = [(i, draw.randrange(9), draw.randrange(9)) for i in range(500)]
    for k in range(0, 500, 10):
        part = np.array(rows[k : k + 10])
        best.add(part[:, 1:].astype(float), part[:, 0])
    item, doc, score = (column.tolist() for column in best.rows())
    for asked in (0, 1):
        expected = sorted((-r[1 + asked], r[0]) for r in rows if r[1 + asked])[:3]
        assert [(-s, d) for i, d, s in zip(item, doc, score) if i == asked] == expected


def test_empty_tables_rank_nothing(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert ranked_matches(docs, items).count() == 0
    assert ranked_matches(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def brute_negatives(anchors, rows, positives, negatives, low, high):
    """(anchor, positive, rank, negative, positive score, negative score) by comparing everything."""
    width = max(len(v) for _, v, _ in rows)
    full = np.array([list(v) + [0] * (width - len(v)) for _, v, _ in rows])
    out = []
    for a, vector, label in anchors:
        scores = full @ np.array(list(vector) + [0] * (width - len(vector)))
        ranked = sorted((-int(s), i, other) for s, (i, _, other) in zip(scores, rows) if i != a)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fitting = [(i, -s) for s, i, other in ranked if other != label and low * -score <= 100 * -s <= high * -score]
            out += [(a, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fitting[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"VECTOR_NUMBERS": 6 * 90, "QUERY_NUMBERS": 6 * 7, "SAMPLE_NUMBERS": 6 * 50}])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, sizes):
    draw = np.random.default_rng(4)
    centres = draw.integers(-60, 60, (12, 6))
    rows = [(i, (centres[i % 12] + draw.integers(-9, 9, 6)).tolist(), int(draw.integers(0, 3))) for i in range(700)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(200)]  # many ties
    rows += [(3000, [5, 5], 1), (3050, [], 1), (3001, [0] * 6, 2)]
    odd = [(3100, None, 1), (3150, [1, None], 1), (None, [1] * 6, 1), (3200, [1] * 6, None)]
    for name, value in sizes.items():  # so that there are several parts, chunks and blocks
        monkeypatch.setattr(hard_negatives_module, name, value)
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, label int").repartition(3)
    got = sorted(map(tuple, hard_negatives_module.hard_negatives(table.where("vec_id % 50 = 0"), table, 4, 3).collect()))
    expected = brute_negatives([r for r in rows if r[0] % 50 == 0], rows, 4, 3, 50, 95)
    assert got == expected and len(got) > 100


def test_hard_negatives_of_nothing(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>, label int")
    one = spark.createDataFrame([(1, [1, 2], 1)], none.schema)
    assert hard_negatives_module.hard_negatives(none, none).count() == 0
    assert hard_negatives_module.hard_negatives(one, one).count() == 0


def test_rings_skip_siblings_and_lose_nothing():
    draw = np.random.default_rng(6)
    values = (np.eye(8)[draw.integers(0, 8, 6000)] * 900 + draw.integers(0, 30, (6000, 8))).astype(float)
    ids, labels = np.arange(6000), draw.integers(0, 2, 6000)
    queries = pa.table({"anchor": ids[:60], "label": labels[:60], "vector": values[:60].tolist(), "low": np.full(60, 3e5), "high": np.full(60, 7.9e5)})
    search = hard_negatives_module.WindowSearch(queries, 8, 3, same_label=False)
    search.search(values, ids, labels, float((values**2).sum(1).max()))
    for q in range(60):
        scores = values @ values[q]
        fits = (scores >= 3e5) & (scores <= 7.9e5) & (labels != labels[q])
        expected = sorted(zip(-scores[fits], ids[fits]))[:3]
        assert [(-s, i) for s, i in zip(search.scores[q], search.ids[q]) if s > -np.inf] == expected
    assert search.compared < 0.3 * 60 * 6000
