"""Remove passages that an earlier document already has, by merging Burrows-Wheeler transforms.

A passage is repeated when 50 of its bytes also start in a document with a
smaller id. Two equal 50-byte strings have the same smallest hash among the
shorter strings inside them, so texts are cut into short *segments* around
those smallest hashes, and only segments with the same one need comparing.

A later copy of a whole text loses everything and tells nothing new, so it is
set aside first. Then every task sends its hashes as packed, sorted numbers of
two to three bytes. Segments whose number one document alone has are left out;
the others travel as digests, and bytes are only read for hashes with several
different segments.

Each task gets a bounded number of different segments, leaves out those that
share no hash of 50 bytes with another, makes the transform of each small shard, and merges the shards: starting from shard after
shard, the interleaving of their suffixes is refined once for every two bytes
of depth. Suffixes that are still together at depth 50 share 50 bytes. Around
a string with too many different surroundings for one task, the 50-byte
strings themselves are grouped instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxhouse.llm.textblocks import RunningHash, text_blocks
from wxhouse.llm.worktables import stored

#: Bits of the table that says which hashes several documents have. A full table only makes the work slower.
SLOTS = 1 << 27
#: Hashes are packed by their lowest 24 bits; a task packs this many at a time.
LOW_BITS, PACKED = 24, 1 << 20
#: Different segments in one task's comparison, on average, and in one of its shards.
GROUP_SEGMENTS, SHARD_SEGMENTS = 4_000, 500
#: Symbols of UTF-8 text, whose highest byte is 244, with the mark at its end. Two of them fit into 16 bits.
SYMBOLS = 246


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, first byte, windows) of every segment; ``length`` is that of a window, about half of it that of a hashed string."""
    inner = length // 2 + 1
    choices = length - inner + 1
    n = len(data) - length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    least, width = RunningHash(data).each(inner), 1
    while width < choices:
        step = min(width, choices - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(length, n + length) <= offsets[row + 1]
    change = np.ones(n, bool)
    change[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    # Periodic text keeps one hash for long; such runs are cut as well.
    run = np.flatnonzero(change)
    change |= (np.arange(n) - np.repeat(run, np.diff(np.append(run, n)))) % choices == 0
    first = np.flatnonzero(change)
    windows = np.diff(np.append(first, n))
    use = inside[first]
    first = first[use]
    return row[first], least[first].view(np.int64), first, windows[use]


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of texts in sorted order, and where in their concatenation each suffix begins.

    Every text ends with a mark below all bytes, and its last symbols come
    before its first. The transform has the two symbols before each suffix, as
    one number, so that a merge goes two symbols deeper at a time.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    # UTF-8 has no byte 255; adding 1 makes it the lowest.
    whole = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8) + np.uint8(1)
    first, own = np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(sizes, sizes)
    place = np.arange(len(whole)) - first
    width = int(sizes.max())
    suffixes = np.lib.stride_tricks.sliding_window_view(np.append(whole, np.zeros(width - 1, np.uint8)), width).copy()
    suffixes[np.arange(width) >= (own - place)[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    pairs = whole[first + (place - 2) % own].astype(np.uint16) * SYMBOLS + whole[first + (place - 1) % own]
    return pairs[order], order


def merged(shards: list[tuple[np.ndarray, np.ndarray]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each suffix of all shards begins, in order of its first ``depth`` symbols, and the number of its group of equals."""
    sizes = [len(pairs) for pairs, _ in shards]
    source = np.repeat(np.arange(len(shards), dtype=np.min_scalar_type(len(shards))), sizes)
    pairs = np.concatenate([s for s, _ in shards])
    group = np.zeros(len(source), np.int64)
    for symbols in [pairs % SYMBOLS] * (depth % 2) + [pairs] * (depth // 2):
        # Each shard's transform is read in its own order, at the places the interleaving gives it.
        read = np.empty_like(symbols)
        read[np.argsort(source, kind="stable")] = symbols
        order = np.argsort(read, kind="stable")
        source, read, group = source[order], read[order], group[order]
        group = np.cumsum(np.append(0, (read[1:] != read[:-1]) | (group[1:] != group[:-1])))
    base = np.cumsum([0, *sizes[:-1]])
    starts = np.empty(len(source), np.int64)
    starts[np.argsort(source, kind="stable")] = np.concatenate([s + b for (_, s), b in zip(shards, base)])
    return starts, group


def _with_common_windows(texts: list[bytes], length: int) -> list[int]:
    """The texts that can share a window: all others have only windows whose hash occurs once."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    n = max(0, len(data) - length + 1)
    row = np.repeat(np.arange(len(texts)), sizes)[:n]
    inside = np.arange(length, n + length) <= np.cumsum(sizes)[row]
    value, row = RunningHash(data).each(length)[inside] if n else np.zeros(0, np.uint64), row[inside]
    order = np.argsort(value)
    same = np.flatnonzero(value[order[1:]] == value[order[:-1]])
    return np.unique(row[np.append(order[same], order[same + 1])]).tolist()


def earlier_windows(texts: list[bytes], owners: np.ndarray, length: int, shard: int) -> list[np.ndarray]:
    """For each text, the starts of its windows that also occur in a text with a smaller owner; ``shard`` texts share a transform."""
    found = [np.zeros(0, np.int64)] * len(texts)
    order = sorted(_with_common_windows(texts, length), key=texts.__getitem__)
    if not order:
        return found
    shards = [transform([texts[i] for i in order[k : k + shard]]) for k in range(0, len(order), shard)]
    starts, group = merged(shards, length)
    sizes = np.array([len(texts[i]) + 1 for i in order])
    first = np.cumsum(sizes) - sizes
    text = np.searchsorted(first, starts, side="right") - 1
    place = starts - first[text]
    whole = place + length < sizes[text]
    text, place, group = text[whole], place[whole], group[whole]
    owner = owners[np.array(order)[text]]
    least = np.full(int(group.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, owner)
    late = least[group] < owner
    by_text = np.lexsort((place[late], text[late]))
    text, place = text[late][by_text], place[late][by_text]
    for part in np.split(np.arange(len(text)), np.flatnonzero(np.diff(text)) + 1) if len(text) else []:
        found[order[text[part[0]]]] = place[part]
    return found


def without_repeats(documents: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes``, ``removed`` (byte ranges, end exclusive), ``n_removed`` and ``kept_sha256`` of every document.

    A byte goes if any ``length``-byte string over it also starts in a document
    with a smaller id; strings are judged on the texts as given and never cross
    documents. A null text is empty. Ids are whole numbers; a row without one
    neither loses bytes nor takes them from others.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    known = docs.where("id is not null")
    copies = stored(_later_copies(known), "copies")
    first = known.join(copies, "id", "left_anti")
    shared = _slots(_shared_hashes(first, length))
    found = stored(first.mapInArrow(_cutter(shared, length, False), "id long, hash long, digest long, start int, size int"), "segments")
    different = stored(found.groupBy("hash", "digest").agg(F.min("id").alias("first_id")), "segments")
    several = _slots(different.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"))
    compared = stored(
        first.mapInArrow(_cutter(several, length, True), "id long, hash long, digest long, segment binary")
        .groupBy("hash", "digest", "segment").agg(F.min("id").alias("first_id")), "segments")
    earlier = _earlier(compared, length)
    # A later copy of a segment goes as a whole; its first owner loses only what other segments had before.
    marked = found.join(different, ["hash", "digest"]).join(earlier, ["hash", "digest"], "left")
    span = lambda a, b: F.struct(a.cast("long").alias("start"), b.cast("long").alias("end"))
    spans = F.when(F.col("id") > F.col("first_id"), F.array(span(F.col("start"), F.col("start") + F.col("size")))).otherwise(
        F.transform("earlier", lambda w: span(F.col("start") + w, F.col("start") + w + length)))
    whole = copies.where(F.col("size") >= length).select("id", span(F.lit(0), F.col("size")).alias("span"))
    ranges = marked.select("id", F.explode(spans).alias("span")).union(whole).groupBy("id").agg(F.collect_list("span").alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, counts, digests = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = (text.as_py() or "").encode()
                runs = _joined(spans.values) if spans.is_valid else []
                edges = [0, *(x for run in runs for x in run), len(data)]
                digests.append(hashlib.sha256(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))).hexdigest())
                sizes.append(len(data)), counts.append(sum(b - a for a, b in runs)), removed.append([{"start": a, "end": b} for a, b in runs])
            yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(counts, pa.int64()), pa.array(digests, pa.string())], ["id", "n_bytes", "removed", "n_removed", "kept_sha256"])

    out = docs.join(ranges, "id", "left").mapInArrow(keep, "id long, n_bytes long, removed array<struct<start:long,end:long>>, n_removed long, kept_sha256 string")
    return out.withColumnRenamed("id", id_column)


def _later_copies(docs: DataFrame) -> DataFrame:
    """Id and bytes of the documents whose whole text a document with a smaller id has."""
    texts = docs.where("text is not null").select("id", F.md5("text").alias("digest"), F.octet_length("text").alias("size"))
    several = texts.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    return texts.join(several, "digest").where("id > first_id").select("id", "size").distinct()


def _shared_hashes(docs: DataFrame, length: int) -> DataFrame:
    """The lowest bits of all segment hashes that several documents have, and of a few that one alone has.

    The number of bits follows the size of the corpus, so that few different
    hashes agree in them.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((4 * size).bit_length(), SLOTS.bit_length()), 40)
    low_mask = np.uint64((1 << LOW_BITS) - 1)

    def packed(values: list[np.ndarray]) -> pa.RecordBatch:
        # Each value is a hash with the number of its document below it.
        both = np.sort(np.concatenate(values))
        value = both >> np.uint64(LOW_BITS)
        begin = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        several = both[begin] != both[np.append(begin[1:], len(both)) - 1]
        rows = []
        for is_shared in (False, True):
            chosen = value[begin[several == is_shared]]
            high = chosen >> np.uint64(LOW_BITS)
            for part in np.split(chosen, np.flatnonzero(high[1:] != high[:-1]) + 1) if len(chosen) else []:
                # Bytes of equal weight lie together: the sorted upper ones then compress to almost nothing.
                planes = (part & low_mask).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T
                rows.append((int(part[0] >> np.uint64(LOW_BITS)), is_shared, planes.tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.bool_(), pa.binary()))], ["high", "shared", "low"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count, documents = [], 0, 0
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                row, value, _, _ = segments(data, offsets, length)
                if documents + len(offsets) > 1 << LOW_BITS or count > PACKED:
                    if count:
                        yield packed(waiting)
                    waiting, count, documents = [], 0, 0
                value = value.view(np.uint64) & np.uint64((1 << bits) - 1)
                waiting.append(value << np.uint64(LOW_BITS) | (row + documents).astype(np.uint64))
                count, documents = count + len(row), documents + len(offsets)
        if count:
            yield packed(waiting)

    def several(high: int, seen: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.flatnonzero(seen > 1) + (high << LOW_BITS), pa.int64())], ["hash"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, np.zeros(1 << LOW_BITS, np.uint8)
        for batch in batches:
            for high, is_shared, low in zip(*(c.to_pylist() for c in batch.columns)):
                if high != current:
                    if current is not None:
                        yield several(current, seen)
                    current = high
                    seen[:] = 0
                planes = np.frombuffer(low, np.uint8).reshape(3, -1).astype(np.uint32)
                place = planes[0] | planes[1] << 8 | planes[2] << 16
                seen[place] = 2 if is_shared else np.minimum(seen[place] + 1, 2)
        if current is not None:
            yield several(current, seen)

    numbers = docs.select("text").mapInArrow(pack, "high int, shared boolean, low binary")
    return numbers.repartition("high").sortWithinPartitions("high").mapInArrow(unpack, "hash long")


def _earlier(compared: DataFrame, length: int) -> DataFrame:
    """For each different segment, the starts of its windows that a segment with a smaller first owner has."""
    shard, groups = SHARD_SEGMENTS, max(1, -(-compared.count() // GROUP_SEGMENTS))

    def compare(rows: pa.Table) -> pa.Table:
        windows = earlier_windows(rows["segment"].to_pylist(), rows["first_id"].to_numpy(), length, shard)
        return rows.select(["hash", "digest"]).append_column("earlier", pa.array(windows, pa.list_(pa.int64())))

    crowded = stored(compared.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_SEGMENTS).select("hash"), "segments")
    merged_ones = (
        compared.join(crowded, "hash", "left_anti").withColumn("part", F.pmod(F.xxhash64("hash"), F.lit(groups)))
        .groupBy("part").applyInArrow(compare, "hash long, digest long, earlier array<long>").where("size(earlier) > 0"))
    starts = F.sequence(F.lit(0), F.octet_length("segment") - length)
    windows = (
        compared.join(crowded, "hash", "left_semi").select("hash", "digest", "segment", "first_id", F.explode(starts).alias("start"))
        .select("hash", "digest", "first_id", "start", F.expr(f"substring(segment, start + 1, {length})").alias("window")))
    least = windows.groupBy("window").agg(F.min("first_id").alias("least_id"))
    grouped_ones = windows.join(least, "window").where("least_id < first_id").groupBy("hash", "digest").agg(F.collect_list(F.col("start").cast("long")).alias("earlier"))
    return stored(merged_ones.union(grouped_ones), "segments")


def _slots(hashes: DataFrame):
    """A broadcast table of ``SLOTS`` bits in which the slots of the hashes are set."""
    slots = hashes.select(F.expr(f"pmod(hash, {SLOTS})").alias("slot"))
    words = slots.groupBy(F.expr("cast(slot div 64 as int)").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow()
    table = np.zeros(SLOTS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def _cutter(slots, length: int, with_bytes: bool):
    """Segments whose hash has its slot set: their bytes, or only where they lie."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                row, value, start, windows = segments(data, offsets, length)
                slot = value % SLOTS
                use = (slots.value[slot // 64] >> (slot % 64).astype(np.uint64)) & np.uint64(1) == 1
                row, value, start, end = row[use], value[use], start[use], (start + windows)[use] + length - 1
                columns = {"id": batch.column("id").take(pa.array(row + first)), "hash": pa.array(value), "digest": pa.array(RunningHash(data)(start, end).view(np.int64))}
                if with_bytes:
                    columns["segment"] = pa.array([data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())], pa.binary())
                else:
                    columns |= {"start": pa.array((start - offsets[row]).astype(np.int32)), "size": pa.array((end - start).astype(np.int32))}
                yield pa.RecordBatch.from_pydict(columns)

    return cut


def _joined(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Overlapping or touching spans as one, in order."""
    starts, ends = spans.field("start").to_numpy(), spans.field("end").to_numpy()
    if not len(starts):
        return []
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = starts[1:] > ends[:-1]
    return list(zip(starts[np.append(True, apart)].tolist(), ends[np.append(apart, True)].tolist()))
