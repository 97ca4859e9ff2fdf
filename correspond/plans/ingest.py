"""Batch ingest of landed header records.

``ingest_new_mail`` turns raw header records into the rows a load appends:
new messages (not loaded and not failed before in the same tenant), their
recipients, and failure rows for records that cannot be ingested.
``ingest_into_facts`` stores them as one load of a facts dataset, so a rerun
finds everything loaded and adds nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from correspond.functions.persist import materialize
from correspond.operators import headers
from correspond.session import scratch_path
from correspond.sources.facts import new_load, read_loads, write_load
from correspond.sources.tables import FAILURES_SCHEMA, read_table

LISTED_TENANTS = 1_000


@dataclass
class IngestResult:
    messages: DataFrame
    recipients: DataFrame
    failures: DataFrame


def load_time_now() -> dt.datetime:
    """The run's load time: now in UTC, whole seconds."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def ingest_new_mail(raw: DataFrame, messages: DataFrame, failures: DataFrame,
                    load_time, logged: DataFrame | None = None) -> IngestResult:
    """The rows that loading ``raw`` appends.

    ``messages`` and ``failures`` hold the ids loaded or failed before;
    ``logged`` holds the ``record_key`` of failing records not to log again.
    """
    extracted = materialize(headers.extract(raw))
    failed_now = headers.quarantine(extracted, load_time)
    if logged is not None:
        failed_now = failed_now.join(logged.select("record_key"), on="record_key", how="left_anti")
    winners = materialize(headers.winning_records(extracted.where(F.col("message_id").isNotNull())))
    fresh = materialize(headers.new_records(winners, possibly_loaded(messages, winners),
                                            possibly_loaded(failures, winners)))
    return IngestResult(
        messages=headers.message_rows(fresh, load_time),
        recipients=headers.recipient_rows(fresh, load_time),
        failures=failed_now,
    )


def possibly_loaded(facts: DataFrame, records: DataFrame) -> DataFrame:
    """The ``facts`` of the tenants that ``records`` belong to, by a filter that skips files.

    Up to ``LISTED_TENANTS`` tenants are named one by one, more by their range.
    """
    tenants = sorted(r.user_id for r in records.select("user_id").distinct().limit(LISTED_TENANTS + 1).collect())
    if len(tenants) <= LISTED_TENANTS:
        return facts.where(F.col("user_id").isin(tenants))
    low, high = records.agg(F.min("user_id"), F.max("user_id")).first()
    return facts.where(F.col("user_id").between(low, high))


def ingest_into_facts(raw: DataFrame, path: str, base_messages: DataFrame | None = None,
                      base_failures: DataFrame | None = None, load_time=None,
                      stream: str | None = None, load: str | None = None) -> IngestResult:
    """Ingest ``raw`` against everything loaded so far and return what was stored at ``path``.

    The rows become one load of the dataset; under a name used before, they
    replace that load and don't count as loaded.  A ``stream`` is one load
    spread over many: a message whose bad copy landed first is still ingested
    from a good copy that lands later, so the stream's own failures don't count
    as failed before.
    """
    spark, load, load_time = raw.sparkSession, load or new_load(), load_time or load_time_now()
    earlier = {name: read_loads(spark, path, name).where(F.col("load") != load) for name in ("messages", "failures")}
    loaded = earlier["messages"].select("user_id", "message_id")
    failed = earlier["failures"].where(~F.col("stream").eqNullSafe(stream) | F.lit(stream is None)) \
        .select("user_id", "message_id")
    if base_messages is not None:
        loaded = loaded.unionByName(base_messages.select("user_id", "message_id"))
    if base_failures is not None:
        failed = failed.unionByName(base_failures.select("user_id", "message_id"))
    new = ingest_new_mail(raw, loaded, failed, load_time, earlier["failures"])
    write_load(spark, path, {"messages": new.messages, "recipients": new.recipients,
                             "failures": new.failures.withColumn("stream", F.lit(stream))}, load)
    return IngestResult(*[read_loads(spark, path, name).where(F.col("load") == load).drop("load")
                          for name in ("messages", "recipients", "failures")])


# -- jobs over a folder of tables -----------------------------------------------

def _extracted(spark: SparkSession, folder: str) -> DataFrame:
    return headers.extract(read_table(spark, folder, "raw_headers"))


def load_landed(spark: SparkSession, folder: str, load_time=None,
                path: str | None = None) -> IngestResult:
    """Add the landed headers to the facts at ``path`` (a new dataset by default)."""
    return ingest_into_facts(read_table(spark, folder, "raw_headers"), path or scratch_path(spark, "loaded_headers"),
                             read_table(spark, folder, "messages"),
                             read_table(spark, folder, "failures"), load_time)


def header_batch_ingest(spark: SparkSession, folder: str, load_time=None,
                        path: str | None = None) -> DataFrame:
    """Load the landed headers; returns the message rows that were appended."""
    return load_landed(spark, folder, load_time, path).messages


def header_recipients(spark: SparkSession, folder: str, load_time=None,
                      path: str | None = None) -> DataFrame:
    """Load the landed headers; returns the recipient rows stored with the messages."""
    return load_landed(spark, folder, load_time, path).recipients


def ingest_quarantine(spark: SparkSession, folder: str, load_time=None,
                      path: str | None = None) -> DataFrame:
    """Load the landed headers; returns the failure rows that were appended."""
    return load_landed(spark, folder, load_time, path).failures.select(*FAILURES_SCHEMA.names)


def envelope_parse(spark: SparkSession, folder: str) -> DataFrame:
    return headers.envelope_parse(read_table(spark, folder, "raw_headers"))


def header_fields(spark: SparkSession, folder: str) -> DataFrame:
    return headers.header_fields(read_table(spark, folder, "raw_headers"))


def subject_decode(spark: SparkSession, folder: str) -> DataFrame:
    return headers.subject_decode(_extracted(spark, folder))


def address_parse(spark: SparkSession, folder: str) -> DataFrame:
    return headers.address_parse(_extracted(spark, folder))


def header_times(spark: SparkSession, folder: str) -> DataFrame:
    return headers.header_times(_extracted(spark, folder))


def message_lookup(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """Look up messages by (user_id, hex id) in the landed headers.

    By default the wanted ids are those of every loaded message: landed
    replays of loaded mail are re-extracted, e.g. to audit the stored rows.
    """
    raw = read_table(spark, folder, "raw_headers")
    if wanted is None:
        wanted = read_table(spark, folder, "messages").select("user_id", "message_id")
    return headers.lookup_messages(headers.extract(raw), wanted)


def extract_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One parsed record per landed header record: ids, times, decoded subject,
    address lists and the quarantine reason (NULL when the record is good)."""
    ex = _extracted(spark, folder)
    return ex.select("user_id", "uid", "message_id", "thread_id", "msg_uid", "landed_at",
                     "date", "received", F.col("decoded.subject").alias("subject"),
                     F.col("decoded.from_list").alias("from_list"),
                     F.col("decoded.to_list").alias("to_list"),
                     F.col("decoded.cc_list").alias("cc_list"),
                     F.col("decoded.bcc_list").alias("bcc_list"), "error")
