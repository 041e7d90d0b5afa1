"""Training corpus pipeline: from raw documents to packed token sequences.

Every stage reads what the one before it kept, and its result is written before
the next begins, so a lost executor costs a part of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxhouse.llm import language_id
from wxhouse.llm.decontamination import benchmark_overlap
from wxhouse.llm.jaccard_join import similar_groups
from wxhouse.llm.packing import packed_sequences
from wxhouse.llm.personal_data import personal_data, redacted
from wxhouse.llm.queries import tokenizer_file
from wxhouse.llm.worktables import stored
from wxhouse.sources.tables import read_table

#: A text whose best language is less likely than this is in none of the learned languages.
LEAST_LANGUAGE_SCORE = 0.4


def _kept(docs: DataFrame, added: list[str], decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``decide`` returns, with their own columns even where it adds some of the same names."""
    own = {c: f"own {c}" for c in docs.columns if c.lower() in added}
    return decide(docs.withColumnsRenamed(own)).select(*(F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language; drop texts without letters and unclear ones."""
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    model = language_id.train(docs)
    return _kept(docs, ["lang_pred", "score"], lambda d: language_id.with_language(d, model).where(known))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group with a similarity of 0.8 on five-word shingles.

    Repeated rows count once. Rows without an id stay.
    """
    copies = similar_groups(docs, width=5, percent=80).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    items = read_table(spark, sf_dir, "benchmark")
    return _kept(docs, ["n_words", "n_hit", "hit_items", "hit_spans"], lambda d: benchmark_overlap(d, items).where("n_hit = 0 or 20 * n_hit < n_words"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; all documents stay."""
    clean = _kept(docs, ["personal_data"], lambda d: personal_data(d).withColumn("text", redacted(F.col("text"), F.col("personal_data"))))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return packed_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
