"""Corpus queries by name: each reads stored tables and applies one operator to all their rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxhouse.llm import language_id
from wxhouse.llm.decontamination import benchmark_overlap
from wxhouse.llm.hard_negatives import hard_negatives
from wxhouse.llm.jaccard_join import similar_groups
from wxhouse.llm.lexical_search import ranked_matches
from wxhouse.llm.near_copies import near_copies
from wxhouse.llm.packing import packed_sequences
from wxhouse.llm.personal_data import personal_data
from wxhouse.llm.repeated_text import without_repeats
from wxhouse.llm.token_counts import token_counts
from wxhouse.llm.vector_search import top_products
from wxhouse.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file in the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles have a Jaccard similarity of 0.9 or more."""
    return similar_groups(read_table(spark, folder, "documents"), width=3, percent=90)


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    counts = token_counts(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat 13 words of a benchmark item; contaminated from a twentieth of its words."""
    overlap = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return overlap.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"), "hit_spans")


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return packed_sequences(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the basic kinds, and all spans as kind:start:end."""
    found = personal_data(read_table(spark, folder, "documents")).select("doc_id", "personal_data")
    basic = ["email", "ip", "card", "phone"]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, basic), F.sha2(listed(F.filter("personal_data", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"))


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents, by a checksum of the id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.train(documents.where("not held_out"))
    return language_id.with_language(documents.select("doc_id", "text", "held_out"), model).drop("text")


def _whole_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Stored vectors without null or infinite components, as ``vector``, in steps of 1/256."""
    finite = F.expr("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return read_table(spark, folder, "embeddings").where(finite).withColumn("vector", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))


def exact_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector with all others, on components in steps of 1/256."""
    vectors = _whole_vectors(spark, folder).select("vec_id", "vector")
    return top_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 50 bytes that an earlier document has."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def ranked_lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their terms."""
    return ranked_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=50)


def hard_negative_mining(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector and its 5 nearest of the same label, 3 of other labels with half to 95 % of that score.

    Every seventh vector gets the next label first, so that some near vectors differ in label.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _whole_vectors(spark, folder).select("vec_id", "vector", label.alias("label"))
    return hard_negatives(vectors.where("vec_id % 50 = 0"), vectors, positives=5, negatives=3, low_percent=50, high_percent=95)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles have a Jaccard similarity of 0.85 or more, and the one to keep."""
    return near_copies(read_table(spark, folder, "documents"), width=3, percent=85)
