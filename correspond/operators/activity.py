"""Resolved mail and per-correspondent activity.

The directory maps each (tenant, lower-cased address) to a correspondent.
Messages resolve through their sender, recipient rows through their address;
unknown addresses drop out.  Inbound mail is a message from someone else that
lists the owner (To, Cc or Bcc), counted once per message row.  Outbound mail
is the owner's messages, one edge per recipient row, so To plus Cc for one
person counts twice.

Plan notes: the facts pair on (user_id, message_id); the directory joins on
(user_id, email_address) and is many-to-one, so no fact row multiplies.  The
caller decides how the directory side travels (``Mailbox`` broadcasts it when
its counted size is small); otherwise it is a shuffle join whose partitions
swollen by hot addresses (mailing lists) adaptive execution splits.
The owner's messages are selected before the fact-to-fact join, so the
recipient scan only meets the owner's sent mail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from correspond.functions.expressions import event_day, event_time
from correspond.functions.ranking import rank_desc
from correspond.sources.tables import MESSAGE_COLUMNS

RESOLVED_MESSAGE_COLUMNS = MESSAGE_COLUMNS + ["from_correspondent_id", "from_correspondent_name"]
EDGE_COLUMNS = RESOLVED_MESSAGE_COLUMNS + [
    "recipient_real_name", "recipient_email_address", "recipient_type",
    "recipient_correspondent_id", "recipient_correspondent_name",
]


def flag_owner(dir_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """The directory with ``is_owner``: the row's name is the account's real name.

    The owner's correspondent is the one named like the account holder, so
    the flag travels with every address and no join on the tenant alone is
    needed later (such a join would send a whole tenant to one task).
    """
    names = (accounts.where(F.col("real_name").isNotNull())
             .select(F.col("id").alias("user_id"), F.col("real_name").alias("correspondent_name"),
                     F.lit(True).alias("_owner")).dropDuplicates(["user_id", "correspondent_name"]))
    return (dir_df.join(names, on=["user_id", "correspondent_name"], how="left")
            .withColumn("is_owner", F.coalesce("_owner", F.lit(False))).drop("_owner"))


def _sender_lookup(flagged: DataFrame) -> DataFrame:
    return flagged.select("user_id",
                          F.col("email_address").alias("_from_addr"),
                          F.col("correspondent_id").alias("from_correspondent_id"),
                          F.col("correspondent_name").alias("from_correspondent_name"),
                          F.col("is_owner").alias("_from_owner"))


def _recipient_lookup(flagged: DataFrame) -> DataFrame:
    return flagged.select("user_id",
                          F.col("email_address").alias("_to_addr"),
                          F.col("correspondent_id").alias("recipient_correspondent_id"),
                          F.col("correspondent_name").alias("recipient_correspondent_name"),
                          F.col("is_owner").alias("_to_owner"))


def owner_ids(ids: DataFrame, accounts: DataFrame) -> DataFrame:
    """The owner's correspondent id: the id whose name is the account's real name."""
    names = accounts.where(F.col("real_name").isNotNull()) \
        .select(F.col("id").alias("user_id"), F.col("real_name").alias("correspondent_name"))
    return ids.join(names, on=["user_id", "correspondent_name"], how="inner") \
        .select("user_id", F.col("correspondent_id").alias("owner_id"))


def _resolved_flagged(messages: DataFrame, flagged: DataFrame) -> DataFrame:
    m = messages.withColumn("_from_addr", F.lower("from_email_address"))
    return m.join(_sender_lookup(flagged), on=["user_id", "_from_addr"], how="inner") \
        .drop("_from_addr")


def resolved_messages(messages: DataFrame, flagged: DataFrame) -> DataFrame:
    """Messages with the sender's correspondent; unknown senders drop out."""
    return _resolved_flagged(messages, flagged).select(*RESOLVED_MESSAGE_COLUMNS)


def _recipients_resolved(recipients: DataFrame, flagged: DataFrame) -> DataFrame:
    r = recipients.select("user_id", "message_id", "recipient_real_name",
                          "recipient_email_address", "recipient_type",
                          F.lower("recipient_email_address").alias("_to_addr"))
    return (r.join(_recipient_lookup(flagged), on=["user_id", "_to_addr"], how="inner")
            .drop("_to_addr"))


def resolved_edges(messages: DataFrame, recipients: DataFrame, flagged: DataFrame) -> DataFrame:
    """Each resolved message paired with each of its resolved recipient rows."""
    rr = _recipients_resolved(recipients, flagged)
    return (resolved_messages(messages, flagged).join(rr, on=["user_id", "message_id"],
                                                      how="inner")
            .select(*EDGE_COLUMNS))


def inbound_messages(messages: DataFrame, recipients: DataFrame,
                     flagged: DataFrame) -> DataFrame:
    """Messages from someone else that list the owner, once per message row."""
    owner_addrs = (flagged.where(F.col("is_owner"))
                   .select("user_id", F.col("email_address").alias("_to_addr")))
    to_owner = (recipients.select("user_id", "message_id",
                                  F.lower("recipient_email_address").alias("_to_addr"))
                .join(owner_addrs, on=["user_id", "_to_addr"], how="left_semi")
                .select("user_id", "message_id"))
    return (_resolved_flagged(messages, flagged)
            .where(~F.col("_from_owner"))
            .join(to_owner, on=["user_id", "message_id"], how="left_semi")
            .select(*RESOLVED_MESSAGE_COLUMNS))


def outbound_edges(messages: DataFrame, recipients: DataFrame, flagged: DataFrame) -> DataFrame:
    """Recipient edges of the owner's messages, the owner as recipient excluded.

    The owner's messages are selected before the fact-to-fact join.
    """
    sent = _resolved_flagged(messages, flagged).where(F.col("_from_owner"))
    rr = _recipients_resolved(recipients, flagged).where(~F.col("_to_owner"))
    return (sent.join(rr, on=["user_id", "message_id"], how="inner")
            .select(*EDGE_COLUMNS))


def addressed_people(recipients: DataFrame, flagged: DataFrame) -> DataFrame:
    """The correspondents on each message's To and Cc lines, without the owner."""
    named = _recipients_resolved(recipients.where(F.col("recipient_type").isin("to", "cc")), flagged)
    return named.where(~F.col("_to_owner")).select(
        "user_id", "message_id", F.col("recipient_correspondent_id").alias("adjacent_id"),
        F.col("recipient_correspondent_name").alias("adjacent_name"))


def last_times(events: DataFrame) -> DataFrame:
    """When each correspondent last wrote to the owner and last got mail."""
    return (events.groupBy("user_id", "correspondent_id", "correspondent_name")
            .agg(F.max(F.when(F.col("_recv") == 1, F.col("event_time"))).alias("last_received"),
                 F.max(F.when(F.col("_sent") == 1, F.col("event_time"))).alias("last_sent")))


def activity(inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    """One row per counted event: outbound edges and inbound messages.

    Columns: user_id, correspondent_id, correspondent_name, event_time, dt,
    _sent (1 for an outbound edge) and _recv (1 for an inbound message).
    Totals, first and last times of both directions then come from one
    aggregation instead of joins between per-direction aggregates.
    """
    sent = outbound.select(
        "user_id", F.col("recipient_correspondent_id").alias("correspondent_id"),
        F.col("recipient_correspondent_name").alias("correspondent_name"),
        event_time().alias("event_time"), F.lit(1).alias("_sent"), F.lit(0).alias("_recv"))
    recv = inbound.select(
        "user_id", F.col("from_correspondent_id").alias("correspondent_id"),
        F.col("from_correspondent_name").alias("correspondent_name"),
        event_time().alias("event_time"), F.lit(0).alias("_sent"), F.lit(1).alias("_recv"))
    return sent.unionByName(recv).withColumn("dt", F.to_date("event_time"))


def daily_sent(outbound: DataFrame) -> DataFrame:
    """Outbound edges per event day and recipient correspondent."""
    return (outbound
            .groupBy("user_id", event_day().alias("dt"),
                     F.col("recipient_correspondent_id").alias("correspondent_id"),
                     F.col("recipient_correspondent_name").alias("correspondent_name"))
            .agg(F.count(F.lit(1)).alias("messages_sent")))


def daily_received(inbound: DataFrame) -> DataFrame:
    """Inbound messages per event day and sender correspondent."""
    return (inbound
            .groupBy("user_id", event_day().alias("dt"),
                     F.col("from_correspondent_id").alias("correspondent_id"),
                     F.col("from_correspondent_name").alias("correspondent_name"))
            .agg(F.count(F.lit(1)).alias("messages_received")))


def daily_exchanged(events: DataFrame) -> DataFrame:
    """Sent and received counts per correspondent and day, a missing side 0.

    One aggregation over the activity table.  An undated message never merges
    with the other direction, so the direction joins the key when the day is
    NULL.
    """
    both = events.withColumn("_undated_side", F.when(F.col("dt").isNull(), F.col("_sent")))
    return (both.groupBy("user_id", "dt", "correspondent_id", "correspondent_name",
                         "_undated_side")
            .agg(F.sum("_sent").cast("long").alias("messages_sent"),
                 F.sum("_recv").cast("long").alias("messages_received"))
            .withColumn("messages_exchanged", F.col("messages_sent") + F.col("messages_received"))
            .select("user_id", "dt", "correspondent_id", "correspondent_name",
                    "messages_sent", "messages_received", "messages_exchanged"))


def exchanged_since(daily: DataFrame, start) -> DataFrame:
    """Totals since ``start`` (inclusive, no upper bound), ranked with gaps."""
    start_col = start if not isinstance(start, str) else F.to_date(F.lit(start))
    totals = (daily.where(F.col("dt") >= start_col)
              .groupBy("user_id", "correspondent_id", "correspondent_name")
              .agg(F.sum("messages_sent").cast("long").alias("messages_sent"),
                   F.sum("messages_received").cast("long").alias("messages_received"),
                   F.sum("messages_exchanged").cast("long").alias("messages_exchanged")))
    ranked = rank_desc(totals, ["user_id"], "messages_exchanged", "mx_rank")
    return ranked.select("user_id", "correspondent_id", "correspondent_name", "messages_sent",
                         "messages_received", "messages_exchanged", "mx_rank")


def all_time_totals(daily: DataFrame, epoch: str = "1980-01-01") -> DataFrame:
    """Totals and volume rank counting mail since ``epoch``, in id order."""
    return exchanged_since(daily, epoch).orderBy("user_id", "correspondent_id")


def received_sent_ratio(totals: DataFrame) -> DataFrame:
    """Received / sent as a double, NULL when nothing was sent; NULL first."""
    ratio = F.when(F.col("messages_sent") != 0,
                   F.col("messages_received").cast("double") / F.col("messages_sent"))
    return totals.withColumn("recv_sent_ratio", ratio) \
        .orderBy(F.col("recv_sent_ratio").desc_nulls_first(), "user_id", "correspondent_id")


def first_last_received(inbound: DataFrame) -> DataFrame:
    return (inbound.groupBy("user_id", F.col("from_correspondent_id").alias("correspondent_id"),
                            F.col("from_correspondent_name").alias("correspondent_name"))
            .agg(F.min(event_time()).alias("first_received"),
                 F.max(event_time()).alias("last_received")))


def first_last_sent(outbound: DataFrame) -> DataFrame:
    return (outbound.groupBy("user_id",
                             F.col("recipient_correspondent_id").alias("correspondent_id"),
                             F.col("recipient_correspondent_name").alias("correspondent_name"))
            .agg(F.min(event_time()).alias("first_sent"),
                 F.max(event_time()).alias("last_sent")))


def message_count(messages: DataFrame) -> DataFrame:
    return messages.groupBy("user_id").agg(F.count(F.lit(1)).alias("message_count"))


def mailbox_date_range(messages: DataFrame) -> DataFrame:
    """First and last UTC day of ``received`` per tenant (``date`` unused)."""
    day = F.to_date("received")
    return messages.groupBy("user_id").agg(F.min(day).alias("min_date"),
                                           F.max(day).alias("max_date"))
