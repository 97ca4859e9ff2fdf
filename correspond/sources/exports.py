"""Result export with field types, and co-located fact storage.

``export_result_json`` writes a report's rows as JSON lines and its schema as
JSON beside them, so dates, timestamps and integer widths survive the round
trip.  ``write_clustered_facts`` stores both fact tables bucketed on
(user_id, message_id) into the same number of buckets, messages sorted by
(user_id, date, message_id) and recipients by (user_id, address), so joins on
the message key read matching buckets without a shuffle.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


ROWS_PER_BUCKET = 4_000_000
MAX_BUCKETS = 100_000  # Spark's own limit


def export_result_json(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").json(os.path.join(path, "rows"))
    df.sparkSession.createDataFrame([(df.schema.json(),)], "schema string").coalesce(1) \
        .write.mode("errorifexists").text(os.path.join(path, "schema"))


def read_result_json(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.text(os.path.join(path, "schema")).first()[0]
    schema = T.StructType.fromJson(__import__("json").loads(text))
    return spark.read.schema(schema).json(os.path.join(path, "rows"))


def write_clustered_facts(messages: DataFrame, recipients: DataFrame, path: str,
                          buckets: int | None = None) -> tuple[str, str]:
    """Store both facts bucketed alike; returns the two table names.

    By default the number of buckets grows with the recipients, of which each
    holds about ``ROWS_PER_BUCKET``; there is at least one for every core.
    """
    if buckets is None:
        cores = messages.sparkSession.sparkContext.defaultParallelism
        buckets = min(MAX_BUCKETS, max(cores, -(-recipients.count() // ROWS_PER_BUCKET)))
    tag = uuid.uuid4().hex[:8]
    m_name, r_name = f"messages_clustered_{tag}", f"recipients_clustered_{tag}"
    (messages.write.mode("errorifexists")
     .bucketBy(buckets, "user_id", "message_id").sortBy("user_id", "date", "message_id")
     .option("path", os.path.join(path, "messages")).saveAsTable(m_name))
    (recipients.write.mode("errorifexists")
     .bucketBy(buckets, "user_id", "message_id").sortBy("user_id", "recipient_email_address")
     .option("path", os.path.join(path, "recipients")).saveAsTable(r_name))
    return m_name, r_name
