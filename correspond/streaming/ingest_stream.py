"""Continuous ingest of landed header records with Structured Streaming.

The landed records are read as a file stream in arrival order.  Each
micro-batch is ingested against everything loaded before it and becomes one
load of the facts dataset, named after the stream and the micro-batch.

Exactly once across restarts: Spark repeats an unfinished micro-batch with the
same number, so its rows replace those of the first attempt.  Records are never
dropped by event time: there is no watermark, late mail is ingested like any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from correspond.plans.ingest import ingest_into_facts
from correspond.sources.facts import read_facts
from correspond.sources.landed import stream_landed_headers
from correspond.streaming.identity import stream_id


def start_header_stream(spark: SparkSession, landed_dir: str, path: str,
                        checkpoint: str, base_messages: DataFrame, base_failures: DataFrame,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        file_glob: str | None = None, fmt: str = "parquet"):
    """Start the ingest stream over files landing in ``landed_dir``.

    ``file_glob`` restricts the files read (e.g. one table's file in a shared
    folder); ``fmt`` is the landed file format (parquet or json).  Returns the
    running ``StreamingQuery``.
    """
    landed = stream_landed_headers(spark, landed_dir, fmt, max_files_per_trigger, file_glob)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint)
        ingest_into_facts(batch, path, base_messages, base_failures, stream=stream, load=f"{stream}-{batch_id}")

    writer = (landed.writeStream.foreachBatch(ingest_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def run_header_stream(spark: SparkSession, landed_dir: str, path: str, checkpoint: str,
                      base_messages: DataFrame, base_failures: DataFrame,
                      max_files_per_trigger: int | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """Process everything landed so far, stop, and return the appended messages."""
    q = start_header_stream(spark, landed_dir, path, checkpoint, base_messages, base_failures,
                            max_files_per_trigger, file_glob=file_glob)
    q.awaitTermination()
    return read_facts(spark, path, "messages")
