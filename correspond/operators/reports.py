"""User-facing relationship reports.

``top_correspondents`` is the home report: per tenant, the people with the
most mail exchanged since a date, among those the owner wrote to more than
``min_sent`` times inside the window and who have written back at some time.
The cut at ``k`` is a per-tenant top-k (a ``row_number`` filter, which Spark
plans as a window group limit), broken by name on ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from correspond.functions.ranking import rank_desc

TOP_COLUMNS = ["user_id", "correspondent_name", "messages_sent", "messages_received",
               "messages_exchanged", "last_contact"]


def last_contact(last_received: str = "last_received", last_sent: str = "last_sent"):
    """last_received when it is later than last_sent, otherwise last_sent."""
    return F.when(F.col(last_received) > F.col(last_sent), F.col(last_received)) \
        .otherwise(F.col(last_sent))


def first_contact(first_sent: str = "first_sent", first_received: str = "first_received"):
    """first_sent when it is earlier than first_received, otherwise first_received."""
    return F.when(F.col(first_sent) < F.col(first_received), F.col(first_sent)) \
        .otherwise(F.col(first_received))


def top_correspondents(events: DataFrame, start, k: int = 75, min_sent: int = 5) -> DataFrame:
    """Top ``k`` per tenant by volume since ``start``, from the activity table.

    One aggregation yields, per correspondent, the totals since ``start``,
    whether mail ever went each way, and the last time each way; candidates
    were written to more than ``min_sent`` times since ``start`` and have
    written at some time.
    """
    start_col = start if not isinstance(start, str) else F.to_date(F.lit(start))
    in_window = F.col("dt") >= start_col
    per = (events.groupBy("user_id", "correspondent_id", "correspondent_name")
           .agg(F.sum(F.when(in_window, F.col("_sent")).otherwise(0)).alias("messages_sent"),
                F.sum(F.when(in_window, F.col("_recv")).otherwise(0)).alias("messages_received"),
                F.max("_sent").alias("_ever_sent"), F.max("_recv").alias("_ever_recv"),
                F.max(F.when(F.col("_recv") == 1, F.col("event_time"))).alias("last_received"),
                F.max(F.when(F.col("_sent") == 1, F.col("event_time"))).alias("last_sent")))
    cand = (per.where((F.col("messages_sent") > min_sent) & (F.col("_ever_sent") == 1)
                      & (F.col("_ever_recv") == 1))
            .withColumn("messages_sent", F.col("messages_sent").cast("long"))
            .withColumn("messages_received", F.col("messages_received").cast("long"))
            .withColumn("messages_exchanged", F.col("messages_sent") + F.col("messages_received"))
            .withColumn("last_contact", last_contact()))
    w = Window.partitionBy("user_id").orderBy(F.col("messages_exchanged").desc(),
                                              F.col("correspondent_name").asc())
    return (cand.withColumn("_pos", F.row_number().over(w))
            .where(F.col("_pos") <= k)
            .select(*TOP_COLUMNS))


STATS_COLUMNS = [
    "user_id", "correspondent_id", "correspondent_name", "sent_1y", "received_1y",
    "exchanged_1y", "rank_1y", "total_sent", "total_received", "total_exchanged",
    "max_mx_trailing30", "max_mx_trailing90", "historical_rank", "top_daily_rank",
    "recv_sent_ratio", "first_sent", "first_received", "first_contact", "last_sent",
    "last_received", "last_contact", "owed_mail", "days_owed",
]


def correspondent_stats(events: DataFrame, peaks: DataFrame, as_of: str,
                        year_start: str, epoch: str = "1980-01-01") -> DataFrame:
    """All-time and one-year statistics, peaks, contact times and mail owed.

    One aggregation over the activity table gives the all-time totals (dated
    mail since ``epoch``), the one-year totals (dated mail since
    ``year_start``, no upper bound) and the first and last times each way;
    the one-year rank comes from the value histogram and the peaks from the
    ranked daily series.  The base set is every correspondent with dated mail
    since ``epoch``; one-year columns are NULL for someone with no mail that
    year.  ``as_of`` does not hide later mail.
    """
    key = ["user_id", "correspondent_id"]
    since_epoch = F.col("dt") >= F.to_date(F.lit(epoch))
    since_year = F.col("dt") >= F.to_date(F.lit(year_start))
    sent, recv = F.col("_sent") == 1, F.col("_recv") == 1

    def count(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    per = (events.groupBy(*key, "correspondent_name")
           .agg(count(since_epoch & sent).alias("total_sent"),
                count(since_epoch & recv).alias("total_received"),
                F.max(since_epoch).alias("_in_base"),
                count(since_year & sent).alias("_sent_1y"),
                count(since_year & recv).alias("_received_1y"),
                F.max(since_year).alias("_in_year"),
                F.min(F.when(sent, F.col("event_time"))).alias("first_sent"),
                F.max(F.when(sent, F.col("event_time"))).alias("last_sent"),
                F.min(F.when(recv, F.col("event_time"))).alias("first_received"),
                F.max(F.when(recv, F.col("event_time"))).alias("last_received"))
           .where(F.col("_in_base")))
    per = per.withColumn("total_exchanged", F.col("total_sent") + F.col("total_received"))
    year = (per.where(F.col("_in_year"))
            .select(*key, F.col("_sent_1y").alias("sent_1y"),
                    F.col("_received_1y").alias("received_1y"),
                    (F.col("_sent_1y") + F.col("_received_1y")).alias("exchanged_1y")))
    year = rank_desc(year, ["user_id"], "exchanged_1y", "rank_1y")
    peak = peaks.select(*key, "max_mx_trailing30", "max_mx_trailing90", "historical_rank",
                        "top_daily_rank")
    as_of_day = F.to_date(F.lit(as_of))
    owed = F.col("last_received") > F.col("last_sent")
    ratio = F.when(F.col("total_sent") != 0,
                   F.col("total_received").cast("double") / F.col("total_sent"))
    return (per.join(year, on=key, how="left")
            .join(peak, on=key, how="left")
            .withColumn("recv_sent_ratio", ratio)
            .withColumn("first_contact", first_contact())
            .withColumn("last_contact", last_contact())
            .withColumn("owed_mail", owed)
            .withColumn("days_owed",
                        F.when(owed, F.datediff(as_of_day, F.to_date("last_received")))
                        .otherwise(F.lit(0)).cast("int"))
            .select(*STATS_COLUMNS))


def owed_mail_detail(stats: DataFrame, max_days: int = 180) -> DataFrame:
    """People who wrote last, fewer than ``max_days`` days ago."""
    return (stats.where(F.col("owed_mail") & (F.col("days_owed") < max_days))
            .select("user_id", "correspondent_id", "correspondent_name", "max_mx_trailing90",
                    "last_sent", "last_received", "days_owed"))


def owed_mail(detail: DataFrame) -> DataFrame:
    """The user-facing owed-mail list."""
    return detail.select("user_id", "correspondent_name", "last_sent", "last_received")


RANK_DROP_COLUMNS = ["user_id", "correspondent_id", "correspondent_name", "current_rank",
                     "historical_rank", "rank_drop", "last_sent", "last_sent_days",
                     "last_received"]


def rank_drop(stats: DataFrame, as_of: str) -> DataFrame:
    """One-year rank minus historical rank, and days since the owner last wrote."""
    as_of_day = F.to_date(F.lit(as_of))
    return stats.select(
        "user_id", "correspondent_id", "correspondent_name",
        F.col("rank_1y").alias("current_rank"),
        "historical_rank",
        (F.col("rank_1y") - F.col("historical_rank")).cast("int").alias("rank_drop"),
        "last_sent",
        F.datediff(as_of_day, F.to_date("last_sent")).cast("int").alias("last_sent_days"),
        "last_received")


def lost_touch(drops: DataFrame, min_days: int = 60) -> DataFrame:
    """People whose rank fell or vanished, not written to for over ``min_days``."""
    fell = (F.col("rank_drop") > 0) | F.col("rank_drop").isNull()
    return (drops.where(fell & (F.col("last_sent_days") > min_days))
            .orderBy(F.col("rank_drop").desc_nulls_last(), F.col("historical_rank").asc(),
                     "user_id", "correspondent_id"))


def top_people(one_year: DataFrame, k: int = 5) -> DataFrame:
    """Everyone whose one-year rank is at most ``k``; ties may admit more."""
    return one_year.where(F.col("mx_rank") <= k).select("user_id", "correspondent_id")


def in_day_order(ranked_series: DataFrame) -> DataFrame:
    return ranked_series.orderBy("dt", "daily_rank", "correspondent_id", "user_id")
