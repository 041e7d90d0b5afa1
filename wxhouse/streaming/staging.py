"""Stream the message topic into the staging table.

The stream is stateless: each micro-batch is decoded with the same
projection the batch decoder uses and handed to a writer, one staging row
per message, in append mode. Progress lives in the checkpoint location, so
a restart with the same location resumes after the last committed batch,
and a fresh location replays the retained topic from its earliest offset.

Delivery into the staging table is at least once (a batch cut short by a
failure is run again), and the warehouse refresh removes repeated rows.
The default writer appends Parquet files under one folder per (run, batch
id), overwriting that folder when a batch id is replayed, which makes a
replayed batch idempotent within one progress location.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wxhouse.operators.messages import decode_messages, decode_messages_text_times
from wxhouse.schemas import staging_schema

BatchWriter = Callable[[DataFrame, int], None]


def _run_tag(checkpoint_dir: str) -> str:
    return hashlib.sha1(checkpoint_dir.encode("utf-8")).hexdigest()[:12]


def folder_writer(staging_dir: str, checkpoint_dir: str) -> BatchWriter:
    """Writer that stores batch ``b`` of this progress location in its own folder (idempotent per batch)."""
    tag = _run_tag(checkpoint_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{staging_dir}/run-{tag}-batch-{batch_id:010d}")

    return write


def jdbc_writer(url: str, table: str, properties: dict[str, str]) -> BatchWriter:
    """Writer that appends each batch to a database table over JDBC."""
    from wxhouse.sources.jdbc import jdbc_append

    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc_append(batch, url, table, properties)

    return write


def read_staging_folder(spark: SparkSession, staging_dir: str) -> DataFrame:
    """All rows the folder writer has stored, with the staging schema."""
    return spark.read.schema(staging_schema()).option("recursiveFileLookup", "true").parquet(staging_dir)


def stream_decode(messages: DataFrame) -> DataFrame:
    """The decoding step of the stream: one staging row per message, no state."""
    return decode_messages(messages)


def start_stream_to_staging(messages: DataFrame, writer: BatchWriter, checkpoint_dir: str,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start decoding a message stream into ``writer``, keeping progress in ``checkpoint_dir``."""
    w = stream_decode(messages).writeStream.outputMode("append").foreachBatch(writer)
    w = w.option("checkpointLocation", checkpoint_dir)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time is not None:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_to_end(messages: DataFrame, writer: BatchWriter, checkpoint_dir: str) -> None:
    """Process everything available now, then stop."""
    start_stream_to_staging(messages, writer, checkpoint_dir, available_now=True).awaitTermination()


def run_some_batches(messages: DataFrame, writer: BatchWriter, checkpoint_dir: str, batches: int,
                     timeout_s: float = 600.0, trigger_interval: str = "1 second") -> int:
    """Run the stream until at least ``batches`` micro-batches have completed, then stop it.

    Returns the number of batches completed. The source should limit the
    batch size (for example ``maxFilesPerTrigger``) so the topic is not
    consumed in one batch. Batches start every ``trigger_interval``, or one
    right after the other if they take longer. A batch that has begun by the
    time of the stop is completed, or cut short and run again on restart.
    """
    q = start_stream_to_staging(messages, writer, checkpoint_dir, available_now=False,
                                processing_time=trigger_interval)
    deadline = time.time() + timeout_s
    done, failure = 0, None
    try:
        while done < batches and failure is None and time.time() < deadline:
            time.sleep(0.05)
            done = sum(1 for p in q.recentProgress if _input_rows(p) > 0)
            failure = q.exception()
    finally:
        q.stop()
    if failure is not None:
        raise failure
    return done


def _input_rows(progress) -> int:
    value = getattr(progress, "numInputRows", None)
    if value is None and isinstance(progress, dict):
        value = progress.get("numInputRows")
    return int(value or 0)


def console_stream(messages: DataFrame, out_dir: str, checkpoint_dir: str, rows_per_batch: int = 20) -> None:
    """Debug consumer: print each decoded micro-batch (times kept as text) and keep the rows.

    Printing shows at most ``rows_per_batch`` rows of a batch, since printing
    collects to the driver; every row is also appended under ``out_dir`` so
    the whole decoded stream can be inspected.
    """
    decoded = decode_messages_text_times(messages)

    def show_and_keep(batch: DataFrame, batch_id: int) -> None:
        print(f"-------- batch {batch_id} --------")
        batch.show(rows_per_batch, truncate=False)
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch-{batch_id:010d}")

    (
        decoded.writeStream.outputMode("append")
        .foreachBatch(show_and_keep)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
