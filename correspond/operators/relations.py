"""How people and the owner deal with each other: answers, company, double entries.

All reports build on the resolved mail of ``operators.activity``.  Windows and
joins are keyed by a person, a message or a name within a tenant, never by the
tenant alone, and the largest of these groups are split further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from correspond.functions.components import connected_components
from correspond.functions.expressions import event_time
from correspond.functions.joins import join_checked
from correspond.functions.persist import materialize

PERSON = ["user_id", "correspondent_id", "correspondent_name"]


def _sender(inbound: DataFrame, *columns) -> DataFrame:
    return inbound.select("user_id", F.col("from_correspondent_id").alias("correspondent_id"),
                          F.col("from_correspondent_name").alias("correspondent_name"), "message_id", *columns)


def _recipient(outbound: DataFrame, *columns) -> DataFrame:
    return outbound.select("user_id", F.col("recipient_correspondent_id").alias("correspondent_id"),
                           F.col("recipient_correspondent_name").alias("correspondent_name"), "message_id", *columns)


def response_times(inbound: DataFrame, outbound: DataFrame, max_days: int = 180) -> DataFrame:
    """How often and how fast messages are answered, per person, direction and month.

    ``replier`` is who had to answer: the owner for a message received, the
    correspondent for one sent.  The answer is the next later message the
    other way, unless it comes ``max_days`` or more later.  Further rows total
    all months (``month`` NULL), all people (``correspondent_id`` NULL), and both.

    Time is cut into periods of ``max_days``.  A message's answer lies in its
    own period or is the first message of the next one, so a window holds one
    period of the mail with one person, plus one row for each direction.
    """
    period = max_days * 86_400_000_000
    mail = (_sender(inbound, F.lit("owner").alias("replier"), F.unix_micros(event_time()).alias("at"))
            .union(_recipient(outbound, F.lit("correspondent").alias("replier"), F.unix_micros(event_time()).alias("at")))
            .where(F.col("at").isNotNull())
            .groupBy(*PERSON, "replier", "message_id").agg(F.min("at").alias("at"))
            .select(*PERSON, "replier", "at", F.floor(F.col("at") / period).alias("period"), F.lit(True).alias("counts")))
    first_of_next = (mail.groupBy(*PERSON, "replier", "period").agg(F.min("at").alias("at"))
                     .select(*PERSON, "replier", "at", F.col("period") - 1, F.lit(False)))
    later = (Window.partitionBy(*PERSON, "period").orderBy(F.col("at").desc())
             .rangeBetween(Window.unboundedPreceding, -1))

    def next_from(side: str) -> Column:
        return F.min(F.when(F.col("replier") == side, F.col("at"))).over(later)

    answer = F.when(F.col("replier") == "owner", next_from("correspondent")).otherwise(next_from("owner"))
    waited = (mail.union(first_of_next).withColumn("wait", answer - F.col("at")).where("counts")
              .withColumn("wait", F.when(F.col("wait") < period, F.col("wait")))
              .withColumn("month", F.trunc(F.to_date(F.timestamp_micros("at")), "month")))
    monthly = (waited.groupBy(*PERSON, "replier", "month")
               .agg(F.count(F.lit(1)).alias("messages"), F.count("wait").alias("answered"), F.sum("wait").alias("wait")))
    person = ["correspondent_id", "correspondent_name"]
    side = ["user_id", "replier"]
    totals = monthly.groupingSets([[*side, *person, "month"], [*side, *person], [*side, "month"], side],
                                  *side, *person, "month").agg(
        F.sum("messages").alias("messages"), F.sum("answered").alias("answered"), F.sum("wait").alias("wait"))
    return totals.select(
        "user_id", "replier", "correspondent_id", "correspondent_name", "month", "messages", "answered",
        (F.col("answered").cast("double") / F.col("messages")).alias("answered_share"),
        F.when(F.col("answered") > 0, F.col("wait").cast("double") / F.col("answered") / 3_600_000_000)
        .alias("mean_hours"))


def contact_periods(inbound: DataFrame, outbound: DataFrame, max_gap_days: int = 60) -> DataFrame:
    """The periods of regular contact with each person, numbered in time order.

    A period ends when nothing follows for more than ``max_gap_days`` (at least
    1) times 24 hours.  ``started_by`` tells who sent its first message: the
    owner, the correspondent, or both at the same moment.

    Mail of one day is always in one period, so it is summed up by day first.
    A window then holds the days with one person, however much mail there was.
    """
    day = 86_400_000_000
    contacts = (_sender(inbound, F.lit(True).alias("came"), F.unix_micros(event_time()).alias("at"))
                .union(_recipient(outbound, F.lit(False).alias("came"), F.unix_micros(event_time()).alias("at")))
                .where(F.col("at").isNotNull())
                .groupBy(*PERSON, "came", "message_id").agg(F.min("at").alias("at")))
    daily = contacts.groupBy(*PERSON, F.floor(F.col("at") / day).alias("day")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"),
        F.min(F.when(F.col("came"), F.col("at"))).alias("came_first"),
        F.min(F.when(~F.col("came"), F.col("at"))).alias("went_first"),
        F.count_if("came").alias("came"), F.count_if(~F.col("came")).alias("went"))
    in_order = Window.partitionBy(*PERSON).orderBy("day")
    gap = F.col("first") - F.lag("last").over(in_order)
    periods = (daily.withColumn("new", F.when(gap <= max_gap_days * day, 0).otherwise(1))
               .withColumn("period", F.sum("new").over(in_order).cast("int"))
               .groupBy(*PERSON, "period").agg(
                   F.min("first").alias("first"), F.max("last").alias("last"), F.min("came_first").alias("came_first"),
                   F.min("went_first").alias("went_first"), F.sum("came").alias("messages_received"),
                   F.sum("went").alias("messages_sent")))
    return periods.select(
        *PERSON, "period", F.timestamp_micros("first").alias("first_contact"),
        F.timestamp_micros("last").alias("last_contact"), "messages_received", "messages_sent",
        F.when(F.col("came_first") == F.col("went_first"), "both")
        .when(F.col("came_first") == F.col("first"), "correspondent").otherwise("owner").alias("started_by"))


def awaited_mail(outbound: DataFrame, last_times: DataFrame, as_of: str) -> DataFrame:
    """People who got the last message and owe an answer, with the messages they left unanswered.

    ``last_times`` has each person's ``last_received`` and ``last_sent``.
    """
    waiting = last_times.where(F.col("last_sent") > F.col("last_received"))
    sent = _recipient(outbound, event_time().alias("sent_at")).drop("correspondent_name")
    unanswered = (join_checked(sent, materialize(waiting), on=["user_id", "correspondent_id"])
                  .where(F.col("sent_at") > F.col("last_received")))
    days = F.datediff(F.to_date(F.lit(as_of)), F.to_date("last_sent"))
    return (unanswered.groupBy(*PERSON, "last_received", "last_sent")
            .agg(F.min("sent_at").alias("first_unanswered"), F.count_distinct("message_id").alias("unanswered_messages"))
            .select(*PERSON, "last_received", "first_unanswered", "last_sent", "unanswered_messages",
                    days.cast("int").alias("days_waiting")))


CROWD = 200  # people of one message that are joined in one go


def adjacent_correspondents(inbound: DataFrame, outbound: DataFrame, addressed: DataFrame) -> DataFrame:
    """Who else is on the To and Cc lines of the mail exchanged with each person.

    ``addressed`` has the people, other than the owner, whom each message names
    there (``user_id, message_id, adjacent_id, adjacent_name``).  Everyone meets
    everyone on a message, so the people of a crowded one are dealt into parts,
    which different tasks join.
    """
    exchanged = materialize(_sender(inbound).union(_recipient(outbound)).distinct())
    people = materialize(addressed.distinct())
    message = ["user_id", "message_id"]
    crowded = materialize(people.groupBy(*message).agg(F.ceil(F.count(F.lit(1)) / CROWD).alias("parts"))
                          .where(F.col("parts") > 1))
    parts = F.coalesce("parts", F.lit(1))
    dealt = join_checked(people, crowded, on=message, how="left").withColumn(
        "part", F.pmod(F.xxhash64("adjacent_id"), parts)).drop("parts")
    asked = join_checked(exchanged, crowded, on=message, how="left").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    shared = (asked.join(dealt, on=[*message, "part"]).where(F.col("adjacent_id") != F.col("correspondent_id"))
              .groupBy(*PERSON, "adjacent_id", "adjacent_name").agg(F.count(F.lit(1)).alias("shared_messages")))
    interactions = exchanged.groupBy("user_id", "correspondent_id").agg(F.count(F.lit(1)).alias("interactions"))
    return (shared.join(interactions, on=["user_id", "correspondent_id"])
            .select(*PERSON, "adjacent_id", "adjacent_name", "shared_messages", "interactions",
                    (F.col("shared_messages").cast("double") / F.col("interactions")).alias("share")))


def plain_name(name: Column) -> Column:
    """A name in lower case with single spaces; NULL unless it has two words or more."""
    plain = F.trim(F.regexp_replace(F.lower(name), r"[ \t]+", " "))
    return F.when(plain.contains(" "), plain)


def correspondent_merges(directory: DataFrame, name_pairs: DataFrame) -> DataFrame:
    """Groups of correspondents that are probably one person, because they share a full name.

    ``name_pairs`` has the names seen with each address.  Everyone with a name
    is linked to the smallest id that has it, not to each other, and links chain.
    """
    ids = directory.select("user_id", "correspondent_id", "correspondent_name").distinct()
    seen = (name_pairs.select("user_id", "email_address", "correspondent_name")
            .join(directory.drop("correspondent_name"), on=["user_id", "email_address"])
            .select("user_id", "correspondent_id", "correspondent_name"))
    names = materialize(ids.union(seen).select("user_id", "correspondent_id", plain_name(F.col("correspondent_name"))
                                               .alias("name")).dropna().distinct())
    first = names.groupBy("user_id", "name").agg(F.min("correspondent_id").alias("b"), F.count(F.lit(1)).alias("n"))
    links = (join_checked(names, materialize(first.where(F.col("n") > 1)), on=["user_id", "name"])
             .select("user_id", F.col("correspondent_id").alias("a"), "b"))
    groups = connected_components(links, within=["user_id"])
    sizes = groups.groupBy("user_id", "root").agg(F.count(F.lit(1)).alias("group_size"))
    return (groups.join(sizes, on=["user_id", "root"])
            .withColumnRenamed("node", "correspondent_id").join(ids, on=["user_id", "correspondent_id"])
            .select(*PERSON, F.col("root").alias("group_id"), "group_size"))
