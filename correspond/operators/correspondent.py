"""Views of one named correspondent, for every tenant at once.

The name is matched exactly and case-sensitively.  These views count by the
UTC day of ``received`` alone (``date`` is not used), so undated mail forms a
NULL day that never merges with the other direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from correspond.functions.expressions import clip_text, event_time
from correspond.operators.series import CALENDAR_END, CALENDAR_START, epoch_week


def correspondent_daily(inbound: DataFrame, outbound: DataFrame, name: str) -> DataFrame:
    """Daily sent and received counts with ``name``, by received day."""
    sent = (outbound.where(F.col("recipient_correspondent_name") == F.lit(name))
            .select("user_id", F.to_date("received").alias("dt"),
                    F.lit(1).alias("_sent"), F.lit(0).alias("_recv")))
    recv = (inbound.where(F.col("from_correspondent_name") == F.lit(name))
            .select("user_id", F.to_date("received").alias("dt"),
                    F.lit(0).alias("_sent"), F.lit(1).alias("_recv")))
    both = sent.unionByName(recv).withColumn(
        "_undated_side", F.when(F.col("dt").isNull(), F.col("_sent")))
    return (both.groupBy("user_id", "dt", "_undated_side")
            .agg(F.sum("_recv").cast("long").alias("messages_received"),
                 F.sum("_sent").cast("long").alias("messages_sent"))
            .select("user_id", "dt", "messages_received", "messages_sent"))


def daily_received_from(inbound: DataFrame, name: str) -> DataFrame:
    """Messages ``name`` sent to the owner, by received day."""
    return (inbound.where(F.col("from_correspondent_name") == F.lit(name))
            .groupBy("user_id", F.to_date("received").alias("dt"))
            .agg(F.count(F.lit(1)).alias("messages_received")))


def daily_sent_to(outbound: DataFrame, name: str) -> DataFrame:
    """Times the owner addressed ``name``, by received day."""
    return (outbound.where(F.col("recipient_correspondent_name") == F.lit(name))
            .groupBy("user_id", F.to_date("received").alias("dt"))
            .agg(F.count(F.lit(1)).alias("messages_sent")))


def _bucketed(daily: DataFrame, bucket: list[Column]) -> DataFrame:
    """Zero-filled bucket totals over each tenant's active span.

    The span runs from the first to the last dated day within the calendar
    range; each bucket's label is its last day inside the span.
    """
    in_range = (F.col("dt").isNotNull()
                & (F.col("dt") >= F.to_date(F.lit(CALENDAR_START)))
                & (F.col("dt") <= F.to_date(F.lit(CALENDAR_END))))
    dated = daily.where(in_range)
    spans = dated.groupBy("user_id").agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    days = spans.select("user_id", F.explode(F.sequence("lo", "hi")).alias("dt"))
    counts = dated.groupBy("user_id", "dt").agg(
        F.sum("messages_received").alias("messages_received"),
        F.sum("messages_sent").alias("messages_sent"))
    filled = days.join(counts, on=["user_id", "dt"], how="left")
    return (filled.groupBy("user_id", *bucket)
            .agg(F.max("dt").alias("dt"),
                 F.coalesce(F.sum("messages_received"), F.lit(0)).cast("long")
                 .alias("messages_received"),
                 F.coalesce(F.sum("messages_sent"), F.lit(0)).cast("long").alias("messages_sent"))
            .select("user_id", "dt", "messages_received", "messages_sent"))


def correspondent_weekly(daily: DataFrame) -> DataFrame:
    """Weekly totals; weeks run Sunday to Saturday and split at New Year."""
    return _bucketed(daily, [F.year("dt").alias("_y"), epoch_week(F.col("dt")).alias("_w")])


def correspondent_monthly(daily: DataFrame) -> DataFrame:
    """Monthly totals."""
    return _bucketed(daily, [F.year("dt").alias("_y"), F.month("dt").alias("_m")])


def direction_series(weekly: DataFrame) -> DataFrame:
    """Weekly totals in long form: one row per week and direction."""
    return weekly.unpivot(["user_id", "dt"], ["messages_received", "messages_sent"],
                          "label", "message_count") \
        .withColumn("label", F.when(F.col("label") == "messages_received", F.lit("received"))
                    .otherwise(F.lit("sent")))


def correspondent_threads(inbound: DataFrame, name: str) -> DataFrame:
    """``name``'s inbound threads: smallest subject, latest time, count; newest first."""
    return (inbound.where(F.col("from_correspondent_name") == F.lit(name))
            .groupBy("user_id", "thread_id")
            .agg(clip_text(F.min("subject"), 95).alias("subject"),
                 F.max(event_time()).alias("received"),
                 F.count(F.lit(1)).alias("message_count"))
            .select("user_id", "subject", "received", "message_count", "thread_id")
            .orderBy(F.col("received").desc_nulls_first(), "user_id", "thread_id"))


def messages_from_correspondent(inbound: DataFrame, name: str) -> DataFrame:
    """``name``'s inbound messages, newest first, subjects cut to 95 characters."""
    return (inbound.where(F.col("from_correspondent_name") == F.lit(name))
            .select("user_id", "thread_id", "message_id", "received",
                    clip_text(F.col("subject"), 95).alias("subject"))
            .orderBy(F.col("received").desc_nulls_first(), "user_id", "message_id"))
