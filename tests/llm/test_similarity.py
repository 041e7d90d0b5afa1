"""Similar groups, repeated passages and vector search against brute force on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from wxhouse.llm import jaccard_join, repeated_text
from wxhouse.llm.components import connected_components
from wxhouse.llm.jaccard_join import similar_groups
from wxhouse.llm.near_copies import _comparer, near_copies, sketch_size
from wxhouse.llm.repeated_text import without_repeats
from wxhouse.llm.vector_search import DualSearch, top_products

SCHEMA = "doc_id long, text string, set string, component_id int"


def made_up_texts() -> list[str | None]:
    """Near copies in a chain, exact copies, common phrases, and empty, null, short and long rows."""
    draw = random.Random(5)
    base = [f"w{draw.randrange(400)}" for _ in range(150)]
    texts: list[str | None] = [None, "", " \n\t", "One two", "one TWO", "one", "é ü", "é ü", "a " * 9000]
    for k in range(40):
        words = list(base)
        for _ in range(k % 6):
            words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(words[: 150 - k % 3]))
    texts += [" ".join(f"y{draw.randrange(10**6)}" for _ in range(60)) + " the same common closing line of many texts" for _ in range(40)]
    return texts


def frame(spark, texts):
    return spark.createDataFrame([(i * 3, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)


def brute_groups(texts, width, percent):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i * 3: (len(s), group[i] * 3) for i, s in enumerate(sets)}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "COMMON", 4)  # so that combinations of shingles occur
    texts = made_up_texts()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(frame(spark, texts), width, percent).collect()}
    assert got == brute_groups(texts, width, percent)


def test_empty_table_has_no_groups(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_copies_equal_brute_force(spark, width, percent):
    draw = random.Random(percent)
    texts = made_up_texts()
    # Two groups that share a long passage, so that their lists overlap but their sets differ.
    passage = [f"p{draw.randrange(10**6)}" for _ in range(90)]
    for group in range(2):
        rest = [f"g{draw.randrange(10**6)}" for _ in range(70)]
        texts += [" ".join([*passage, *rest[: 70 - draw.randrange(5)], f"e{k}"]) for k in range(12)]
    expected = brute_groups(texts, width, percent)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(frame(spark, texts), width, percent).collect()}
    assert got == expected


def test_near_copies_with_repeated_rows_and_missing_ids(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "A b c d e f"), (2, "a b  c d e f"), (None, "x y"), (None, None), (7, None), (8, "")]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(5, 4, 2, False), (5, 4, 2, False), (None, 4, 2, None), (2, 4, 2, True), (None, 1, None, None), (None, 0, None, None), (7, 0, 7, True), (8, 0, 8, True)], key=repr)
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_blocks_link_all_similar_sets():
    draw = np.random.default_rng(9)
    base = [np.unique(draw.integers(0, 2**60, 200)) for _ in range(3)]
    sets = [np.sort(np.append(b[draw.random(len(b)) > 0.03], draw.integers(0, 2**60, 4))) for b in base for _ in range(8)]
    size = sketch_size(85)
    half = lambda is_left: [{"is_left": is_left, "set": i, "label": i, "sketch": (s[:size]).tolist(), "shingles": s.tolist()} for i, s in enumerate(sets)]
    links = _comparer(size, 85)(pa.Table.from_pylist(half(True) + half(False)))
    group = list(range(len(sets)))
    for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
        group = [group[b] if g == group[a] else g for g in group]
    assert len(links) == 21 and [len(set(group[k : k + 8])) for k in (0, 8, 16)] == [1, 1, 1]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    labels = {r["node"]: r["label"] for r in connected_components(edges).collect()}
    assert labels == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


@pytest.mark.parametrize("group", [4000, 2])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_text, "SHARD_SEGMENTS", 7)  # so that shards are merged
    monkeypatch.setattr(repeated_text, "GROUP_SEGMENTS", group)  # 2: so that common strings have too many surroundings for a task
    draw = random.Random(2)
    passage = "".join(draw.choice("abc é") for _ in range(120))
    texts = [t and t[:2500] for t in made_up_texts()[:30]] + [passage, "x" + passage[10:70] + "y", passage[:49], "a" * 300, "a" * 90, "\0" * 60, "\0" * 70]
    texts += [f"{k}{passage[20:90]}{k}" for k in range(12)] + [passage, passage[:49]]
    seen: dict[bytes, int] = {}
    expected = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if seen.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = True
        expected[i * 3] = (int(gone.sum()), hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    got = {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in without_repeats(frame(spark, texts)).collect()}
    assert got == expected


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-40, 40, (900, 8))
    vectors[100:160] = vectors[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (2000, None), (2001, [1, None]), (None, [1] * 8)], "vec_id long, vector array<long>")
    got = top_products(table.where("vec_id % 50 = 0"), table, 5).collect()
    expected = []
    for i in range(0, 900, 50):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(900), -scores)) if j != i][:5]
        expected += [(i, rank, int(j), int(scores[j])) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected


def test_search_skips_far_nodes():
    centres = np.eye(8)[np.arange(4000) % 8] * 1000
    vectors = centres + np.random.default_rng(3).integers(0, 5, (4000, 8))
    compared = []

    class Counting(DualSearch):
        def _compare(self, q, v):
            compared.append(len(q.points) * len(v.points))
            super()._compare(q, v)

    Counting(vectors[:400], np.arange(400), vectors, np.arange(4000), 5)
    assert sum(compared) < 0.5 * 400 * 4000
