"""Table schemas and readers.

Schemas are declared, never inferred.  ``read_table`` reads one Parquet table
of a folder holding ``<name>.parquet`` files; column pruning and filters on
the returned DataFrame reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("thread_id", T.StringType()),
    T.StructField("received", T.TimestampType()),
    T.StructField("from_real_name", T.StringType()),
    T.StructField("from_email_address", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("snippet", T.StringType()),
    T.StructField("size_estimate", T.IntegerType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("uid", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

RECIPIENTS_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("recipient_real_name", T.StringType()),
    T.StructField("recipient_email_address", T.StringType()),
    T.StructField("recipient_type", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

RAW_HEADERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("uid", T.StringType()),
    T.StructField("envelope", T.StringType()),
    T.StructField("header_block", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("uid", T.StringType()),
    T.StructField("line", T.StringType()),
])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("real_name", T.StringType()),
    T.StructField("created_base_tables", T.TimestampType()),
    T.StructField("updated_derived_tables", T.TimestampType()),
])

IDENTITIES_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("email", T.StringType()),
])

SYNCS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("total_messages", T.IntegerType()),
    T.StructField("messages_indexed", T.IntegerType()),
    T.StructField("status_message", T.StringType()),
    T.StructField("last_indexed", T.TimestampType()),
    T.StructField("last_requested", T.TimestampType()),
    T.StructField("last_msg_uid", T.LongType()),
])

FAILURES_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("exception_desc", T.StringType()),
    T.StructField("log_time", T.TimestampType()),
])

PROGRESS_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "messages": MESSAGES_SCHEMA,
    "recipients": RECIPIENTS_SCHEMA,
    "raw_headers": RAW_HEADERS_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "identities": IDENTITIES_SCHEMA,
    "syncs": SYNCS_SCHEMA,
    "failures": FAILURES_SCHEMA,
    "progress_events": PROGRESS_EVENTS_SCHEMA,
}

MESSAGE_COLUMNS = [f.name for f in MESSAGES_SCHEMA.fields]
RECIPIENT_COLUMNS = [f.name for f in RECIPIENTS_SCHEMA.fields]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """Where a file stream finds the table, be it one file or a folder of part files.

    A file stream accepts a single file only through a pattern, so this is
    one that matches exactly the table's path.
    """
    return os.path.join(folder, f"{name}.parque[t]")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    All days, day differences and text timestamps are defined in UTC, so the
    session clock is pinned to UTC for the jobs that read these tables.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # The declared schema spares the footer inference job, and columns are
    # matched by name, so extra columns in a file are ignored.
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
