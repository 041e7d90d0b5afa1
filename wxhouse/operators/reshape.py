"""Row-set reshaping: unions of extracts, ordered previews and exact samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_extracts(frames: list[DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Concatenate extracts by column name (not position), keeping every duplicate."""
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.select(*(columns or frames[0].columns))


def preview_rows(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows ordered by ``order`` then every other column, ascending, nulls last.

    Planned as a top-k (each task keeps its best ``n``), not a full sort.
    """
    order = order or []
    rest = [c for c in df.columns if c not in order]
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order + rest]).limit(n)


def sample_rows(df: DataFrame, n: int = 200, seed: int = 42) -> DataFrame:
    """Exactly min(n, row count) rows drawn without replacement, repeatable for a seed.

    Each row gets a pseudo-random rank from a hash of the seed, its values and its
    number among equal rows, so the draw does not depend on partitioning and every
    row has the same chance, copies included. The ranks are drawn from 128-bit
    digests and their counts alone; the chosen rows are then fetched by digest, so
    only they are moved.
    """
    # Hashes skip nulls, so which columns are null is hashed as well.
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in df.columns])
    digest = ["_first", "_second"]
    hashed = df.withColumns({name: F.xxhash64(F.lit(seed + k), nulls, *df.columns) for k, name in enumerate(digest)})
    counted = hashed.groupBy(*digest).agg(F.count(F.lit(1)).alias("_copies"))
    # Copies are numbered in two steps, so a row with very many needs no long array.
    blocks = counted.withColumn("_block", F.explode(F.expr("sequence(0L, (_copies - 1) div 1000)")))
    copies = blocks.withColumn("_copy", F.explode(F.expr("sequence(_block * 1000, least(_block * 1000 + 999, _copies - 1))")))
    drawn = copies.orderBy(F.xxhash64(F.lit(seed), "_copy", *digest), *digest, "_copy").limit(n)
    times = drawn.groupBy(*digest).agg(F.count(F.lit(1)).alias("_times"))
    # At most n digests, so they fit into every task.
    chosen = hashed.join(F.broadcast(times), digest).dropDuplicates(digest)
    return chosen.withColumn("_time", F.explode(F.expr("sequence(1L, _times)"))).select(*df.columns)
