"""Token counts of whole texts under a subword tokenizer, without a shuffle.

The tokenizer never joins pieces across the start of a run of spaces, so the
count of a text is the sum over its *pre-tokens*: runs of spaces with the word
after them. Counts of frequent pre-tokens come from a compact table that is
broadcast once. Its words are those that the tokenizer's own vocabulary holds
whole, because a vocabulary is built from the most frequent strings; its size
is bounded by the vocabulary, whatever the corpus. Any other pre-token is
encoded once by a worker and stays in that worker's cache.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries of a worker's cache. Frequent words come early, so a full cache keeps what it has.
CACHE_ENTRIES = 1_000_000
SPACE = "▁"
_RUNS = re.compile(" +[^ ]*")


class _Lengths(dict):
    """Token count of a pre-token without its first space; misses are encoded and kept."""

    def __init__(self, frequent: dict[str, int], model: bytes):
        import sentencepiece

        super().__init__(frequent)
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        # A lone space at the end of a text: the library gives no tokens for an empty text.
        self[""] = len(self._encode("a ")) - len(self._encode("a"))

    def __missing__(self, word: str) -> int:
        count = len(self._encode(word))
        if len(word) <= 100 and len(self) < CACHE_ENTRIES:
            self[word] = count
        return count

    def count(self, text: str) -> int:
        if not text:
            return 0
        if SPACE in text:
            text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            return sum(map(self.__getitem__, (run[1:] for run in _RUNS.findall(" " + text))))
        return sum(map(self.__getitem__, text.split(" ")))


def frequent_lengths(model: bytes) -> dict[str, int]:
    """Token counts of the words that the vocabulary holds whole."""
    import sentencepiece

    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("this vocabulary joins words, so counts do not add up over words")
    words = [piece[1:] for piece in pieces if piece.startswith(SPACE) and piece.strip(SPACE)]
    return {word: len(ids) for word, ids in zip(words, tokenizer.encode(words, num_threads=1))}


def token_counts(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text; a null text is empty and has 0 of both.

    ``model_file`` is a SentencePiece model that the driver can read; executors
    get its content, not its path.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    shared = documents.sparkSession.sparkContext.broadcast((frequent_lengths(model), model))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _Lengths(*shared.value)
        for batch in batches:
            counts = [lengths.count(text.as_py() or "") for text in batch.column("text")]
            yield pa.record_batch([batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
