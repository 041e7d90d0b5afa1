"""Passages of benchmark items inside documents.

All windows of all items form one Aho-Corasick automaton over words, and every
document is scanned once. Each word of the items gets a character of its own,
so a document becomes a short string with one character per word and a match
gives word positions, which are then mapped to offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Item text in one automaton. Larger sets of items take several automata, one after another.
AUTOMATON_BYTES = 2_000_000
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_UNKNOWN = "\0"


def words(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and of any characters beyond ASCII."""
    return (text or "").encode().translate(_TO_WORDS).split()


def item_windows(items: list[tuple[str | None, str | None]], width: int) -> tuple[dict[bytes, str], dict[str, set[str]]]:
    """A character for each word of the items, and the item ids of each window in those characters."""
    codes: dict[bytes, str] = {}
    windows: dict[str, set[str]] = {}
    for item, text in items:
        coded = "".join(codes.setdefault(w, chr(n if n < 0xD800 else n + 0x800)) for w in words(text) for n in [len(codes) + 1])
        for k in range(max(1, len(coded) - width + 1) if coded else 0):
            windows.setdefault(coded[k : k + width], set()).update([] if item is None else [item])
    return codes, windows


def benchmark_overlap(documents: DataFrame, items: DataFrame, width: int = 13, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The documents with ``n_words``, ``n_hit``, ``hit_items`` and ``hit_spans`` added.

    A window is ``width`` consecutive words of an item, or all words of a
    shorter one. ``n_hit`` counts the document's words inside any occurrence of
    a window, ``hit_items`` lists the ids of the items concerned as sorted
    strings, and ``hit_spans`` gives the runs of hit words as (start, end) in
    characters of the text, end exclusive. Null or empty texts have no words.
    An item without an id marks words but is not listed.
    """
    spark = documents.sparkSession
    size = items.agg(F.sum(F.octet_length(item_text_column))).first()[0] or 0
    blocks = max(1, -(-size // AUTOMATON_BYTES))
    chosen = items.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("string").alias("text"))
    added = ["n_words", "n_hit", "hit_items", "hit_spans"]
    out = documents.drop(*added).withColumns({
        "n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "hit_items": F.array().cast("array<string>"),
        "hit_spans": F.array().cast("array<struct<start:long,end:long>>"),
    })
    for block in range(blocks):
        rows = chosen.where(F.expr(f"pmod(xxhash64(item, text), {blocks}) = {block}")).collect()
        shared = spark.sparkContext.broadcast(item_windows([tuple(r) for r in rows], width))
        out = out.mapInArrow(_scanner(shared, text_column), out.schema)
    return out


def _scanner(shared, text_column: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        codes, windows = shared.value
        automaton = ahocorasick.Automaton()
        for window, items in windows.items():
            automaton.add_word(window, (len(window), items))
        automaton.make_automaton()
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            counts, hits, found, spans = [], [], [], []
            for text, old_items, old_spans in zip(columns[text_column], columns["hit_items"], columns["hit_spans"]):
                text = text.as_py()
                own = words(text)
                matches = list(automaton.iter("".join(map(codes.get, own, repeat(_UNKNOWN))))) if own and windows else []
                counts.append(len(own))
                old = [(s["start"], s["end"]) for s in old_spans.as_py()]
                if not matches and not old:
                    hits.append(0), found.append([]), spans.append([])
                    continue
                bounds = [m.span() for m in _WORD.finditer(text)]
                hit = {k for end, (length, _) in matches for k in range(end - length + 1, end + 1)}
                hit |= {k for k, (start, end) in enumerate(bounds) if any(a <= start and end <= b for a, b in old)}
                runs: list[list[int]] = []
                for k in sorted(hit):
                    if runs and runs[-1][1] == k - 1:
                        runs[-1][1] = k
                    else:
                        runs.append([k, k])
                hits.append(len(hit))
                found.append(sorted({*old_items.as_py(), *(i for _, (_, items) in matches for i in items)}))
                spans.append([{"start": bounds[a][0], "end": bounds[b][1]} for a, b in runs])
            columns |= {"n_words": pa.array(counts, pa.int64()), "n_hit": pa.array(hits, pa.int64()), "hit_items": pa.array(found, pa.list_(pa.string())), "hit_spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}
            yield pa.record_batch(list(columns.values()), list(columns))

    return scan
