"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents are tokenized in place and only their lengths and checksums move on.
A document longer than a sequence is cut into full pieces and one shorter first
piece. Full pieces are sequences by themselves; the others are packed in groups
of bounded size, each solved by bin completion: take the longest piece left,
enumerate the fillings of the remaining room that no other filling dominates,
least waste first, and give up a branch when its waste rules out an improvement.
A best-fit solution is the first incumbent.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents packed together, on average. Each group can waste about one sequence.
GROUP_DOCUMENTS = 12_000
#: Limits of a group's search, after which the best solution so far counts: bins filled beyond the first
#: solution, fillings tried for one bin, and fillings of one bin rejected because another dominates them.
MORE_BINS, FILLINGS, REJECTED = 1_000, 50, 200

#: How byte-level tokenizers split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(definition: str):
    """A fast encoder for a byte-level BPE tokenizer, given its JSON definition.

    The encoder takes the order of merges from the ids, so the definition must
    number its tokens in the order in which merges make them.
    """
    import tiktoken

    parsed = json.loads(definition)
    if parsed["normalizer"] or parsed["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
        raise ValueError("not a plain byte-level tokenizer")
    vocabulary = parsed["model"]["vocab"]
    made = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in parsed["model"]["merges"]]
    if made != sorted(made):
        raise ValueError("token ids do not follow the order of merges")
    # Printable bytes stand for themselves; the others are numbered from 256.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): n for token, n in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def packed_sequences(documents: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: ``id_column``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A document's ids are those of its text (null: empty) and ``end_id``. Only
    documents longer than ``length`` are cut, and only their first piece may be
    shorter. Pieces of a sequence lie at ``offset`` without gaps from 0. Repeated
    rows are packed once each.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    groups = max(1, -(-documents.count() // GROUP_DOCUMENTS))
    pieces = texts.mapInArrow(_cutter(shared, length, end_id), f"id {kind}, first long, checks array<long>")
    # Rows of one id may be many, so the checksum takes part in the choice of the group.
    # A group has few bytes but much work, so its rows are dealt by number and not joined with other groups' by size.
    packed = pieces.withColumn("pack", F.expr(f"pmod(xxhash64(id, first, checks), {groups})")).repartition(groups, "pack").groupBy("pack").applyInArrow(
        _packer(length), f"id {kind}, first long, checks array<long>, sequence long, place long, more long")
    piece, first = F.col("piece").cast("long"), F.col("first")
    return packed.select("*", F.posexplode("checks").alias("piece", "ids_crc32")).select(
        F.col("id").alias(id_column), F.col("piece").cast("int"),
        F.when(piece == 0, 0).otherwise(first + (piece - 1) * length).alias("start"),
        F.when(piece == 0, first).otherwise(length).cast("long").alias("length"), "ids_crc32",
        F.when(piece == 0, F.col("sequence")).otherwise(F.col("more") + piece - 1).alias("sequence_id"),
        F.when(piece == 0, F.col("place")).otherwise(0).cast("long").alias("offset"))


def _cutter(shared, length: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(shared.value)

        def ids_of(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # its pattern matcher gives up on very long runs of spaces
                from tokenizers import Tokenizer

                return np.array(Tokenizer.from_str(shared.value).encode(text, add_special_tokens=False).ids, np.uint32)

        for batch in batches:
            firsts, checks = [], []
            for text in batch.column("text"):
                ids = np.append(ids_of(text.as_py()), end_id).astype("<u4")
                first = (len(ids) - 1) % length + 1
                firsts.append(first)
                bounds = [0, *range(first, len(ids) + 1, length)]
                checks.append([zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])])
            yield pa.record_batch([batch.column("id"), pa.array(firsts, pa.int64()), pa.array(checks, pa.list_(pa.int64()))], ["id", "first", "checks"])

    return cut


def _packer(length: int):
    def pack(table: pa.Table) -> pa.Table:
        firsts = table["first"].to_numpy()
        sequence, place = np.zeros(len(firsts), np.int64), np.zeros(len(firsts), np.int64)
        rows = {n: np.flatnonzero(firsts == n).tolist() for n in np.unique(firsts).tolist()}
        bins = fewest_bins(np.bincount(firsts, minlength=length + 1).tolist(), length)
        for k, contents in enumerate(bins):
            offset = 0
            for n in contents:
                row = rows[n].pop()
                sequence[row], place[row] = k, offset
                offset += n
        extra = table["checks"].combine_chunks().value_lengths().to_numpy().astype(np.int64) - 1
        base = table["pack"][0].as_py() << 40
        more = len(bins) + np.cumsum(extra) - extra
        return table.drop(["pack"]).append_column("sequence", pa.array(base + sequence)).append_column("place", pa.array(place)).append_column("more", pa.array(base + more))

    return pack


def best_fit(counts: list[int], room: int) -> list[list[int]]:
    """Longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0
    for n in range(room, 0, -1):
        for _ in range(counts[n]):
            fit = rooms >> n
            if fit:
                left = n + (fit & -fit).bit_length() - 1
                k = by_room[left].pop()
                if not by_room[left]:
                    rooms ^= 1 << left
            else:
                left, k = room, len(bins)
                bins.append([])
            bins[k].append(n)
            by_room.setdefault(left - n, []).append(k)
            rooms |= 1 << (left - n)
    return bins


def least_bins(counts: list[int], room: int) -> int:
    """A lower bound: items over half the room need bins of their own, and only some of that room suits the others."""
    c = np.asarray(counts)
    number, size = np.append(0, np.cumsum(c)), np.append(0, np.cumsum(c * np.arange(len(c))))
    half, most = room // 2, 0
    for small in range(half + 1):
        alone = number[-1] - number[room - small + 1]
        paired, used = (x[room - small + 1] - x[half + 1] for x in (number, size))
        rest = size[half + 1] - size[small] - (paired * room - used)
        most = max(most, int(alone + paired + max(0, -(-rest // room))))
    return most


def fewest_bins(counts: list[int], room: int) -> list[list[int]]:
    """Bins of item sizes for ``counts[size]`` items of each size, as few as the search finds."""
    best = best_fit(counts, room)
    total = sum(n * c for n, c in enumerate(counts))
    least, steps = least_bins(counts, room), len(best) + MORE_BINS
    left, items, wasted, deeper = list(counts), sum(counts), 0, True
    #: For each open bin: its longest item, how many fillings were tried, the waste and items of the last.
    bins: list[tuple[int, int, int, list[int]]] = []
    while len(best) > least and steps > 0:
        steps -= 1
        if deeper and not items:
            best, deeper = [[n, *filling] for n, _, _, filling in bins], False
            continue
        if deeper:
            longest, tried = bins[-1][0] if bins else room, 0
            while not left[longest]:
                longest -= 1
            left[longest] -= 1
        elif bins:  # take the last bin back and try its next filling
            longest, tried, waste, filling = bins.pop()
            wasted, items = wasted - waste, items + 1 + len(filling)
            for n in filling:
                left[n] += 1
        else:
            break
        filling = next(islice(_fillings(left, room - longest), tried, None), None) if tried < FILLINGS else None
        waste = 0 if filling is None else room - longest - sum(filling)
        deeper = filling is not None and wasted + waste <= (len(best) - 1) * room - total
        if deeper:
            for n in filling:
                left[n] -= 1
            wasted, items = wasted + waste, items - 1 - len(filling)
            bins.append((longest, tried + 1, waste, filling))
        else:
            left[longest] += 1
    return best


def _fillings(left: list[int], room: int) -> Iterator[list[int]]:
    """Undominated sets of the items left that fit into the room, least waste first."""
    sizes = [n for n in range(1, room + 1) if left[n]]
    # Bit t of sums[i] says whether the i smallest sizes can add up to t.
    sums = [1]
    for n in sizes:
        reach, copies, step = sums[-1], min(left[n], room // n), 1
        while copies > 0:
            reach |= reach << n * min(step, copies)
            copies, step = copies - step, 2 * step
        sums.append(reach & ((2 << room) - 1))

    def exact(target: int, smallest: int) -> Iterator[list[int]]:
        if not target:
            yield []
            return
        for i in range(min(smallest, bisect_right(sizes, target)) - 1, -1, -1):
            n = sizes[i]
            for k in range(min(left[n], target // n), 0, -1):
                if sums[i] >> (target - k * n) & 1:
                    for rest in exact(target - k * n, i):
                        yield [n] * k + rest
            if not sums[i] >> target & 1:
                return

    rejected = 0
    for waste in range(room + 1):
        if sums[-1] >> (room - waste) & 1:
            for filling in exact(room - waste, len(sizes)):
                # A larger item in place of one or two of these would leave easier items for later.
                own = sorted(set(filling))
                pairs = {a + b for i, a in enumerate(own) for b in own[i + (filling.count(a) < 2) :]}
                larger = {n + more for n in own for more in range(1, waste + 1)} | {n + more for n in pairs for more in range(waste + 1)}
                if rejected < REJECTED and any(left[n] > filling.count(n) for n in larger):
                    rejected += 1
                else:
                    yield filling
