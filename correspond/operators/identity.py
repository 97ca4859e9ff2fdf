"""Identity resolution: from noisy (name, address) pairs to correspondents.

A correspondent is a display name with a set of addresses.  Only the owner
and the addresses the owner has written to become correspondents.  Each
address gets its best name -- how the person signs their own mail beats how
others address them, the most used name wins, the smaller name on ties --
and addresses sharing a best name share one correspondent id.

Pipeline (all tenants at once, ``user_id`` leading every key)::

    sender_name_pairs ----------------------------.
    recipient_name_pairs -> recipient_only_... ---+-> all_name_pairs
    all_name_pairs -> ranked_all_name_pairs -> ranked_name_pairs (owner wrote to)
    owner rows + rank-1 names -> best_names -> correspondent_ids -> directory
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from correspond.functions.expressions import (
    display_name,
    matches_last_first,
    rewrite_last_first,
)
from correspond.functions.ranking import ordinal_ids

PAIR_COLUMNS = ["user_id", "email_address", "correspondent_name", "message_count"]


def owner_profiles(accounts: DataFrame, identities: DataFrame) -> DataFrame:
    """Each tenant's real name with each of its own addresses, as stored.

    Identities without an account and accounts without identities give no
    row; repeated identities count once.
    """
    ids = identities.select("user_id", "email").distinct()
    acc = accounts.select(F.col("id").alias("user_id"), "real_name")
    return (ids.join(acc, on="user_id", how="inner")
               .select("user_id", "real_name", "email"))


def sender_name_pairs(messages: DataFrame) -> DataFrame:
    """Counts of (lower-cased sender address, display name) per tenant."""
    addr = F.col("from_email_address")
    return (messages
            .where(addr.isNotNull() & (F.length(addr) > 0))
            .select("user_id",
                    F.lower(addr).alias("email_address"),
                    display_name(F.col("from_real_name"), addr).alias("correspondent_name"))
            .groupBy("user_id", "email_address", "correspondent_name")
            .agg(F.count(F.lit(1)).alias("message_count")))


def recipient_name_pairs(recipients: DataFrame) -> DataFrame:
    """Counts of (lower-cased recipient address, display name) per tenant."""
    addr = F.col("recipient_email_address")
    return (recipients
            .where(addr.isNotNull() & (F.length(addr) > 0))
            .select("user_id",
                    F.lower(addr).alias("email_address"),
                    display_name(F.col("recipient_real_name"), addr).alias("correspondent_name"))
            .groupBy("user_id", "email_address", "correspondent_name")
            .agg(F.count(F.lit(1)).alias("message_count")))


def distinct_senders(sender_pairs: DataFrame) -> DataFrame:
    return sender_pairs.select("user_id", "email_address").distinct()


def distinct_recipients(recipient_pairs: DataFrame) -> DataFrame:
    return recipient_pairs.select("user_id", "email_address").distinct()


def recipient_only_addresses(recipient_pairs: DataFrame, sender_pairs: DataFrame) -> DataFrame:
    """Addresses that receive mail in a tenant but never send any."""
    return (distinct_recipients(recipient_pairs)
            .join(distinct_senders(sender_pairs), on=["user_id", "email_address"],
                  how="left_anti"))


def recipient_only_name_pairs(recipient_pairs: DataFrame, sender_pairs: DataFrame) -> DataFrame:
    """Recipient name pairs of addresses that never send."""
    return recipient_pairs.join(distinct_senders(sender_pairs),
                                on=["user_id", "email_address"], how="left_anti")


def all_name_pairs(sender_pairs: DataFrame, recipient_only_pairs: DataFrame) -> DataFrame:
    """Sender pairs plus recipient-only pairs; the two share no address."""
    return sender_pairs.select(PAIR_COLUMNS).unionByName(recipient_only_pairs.select(PAIR_COLUMNS))


def rank_name_pairs(pairs: DataFrame) -> DataFrame:
    """Number each address's names 1, 2, ... by use, then name (no ties)."""
    w = Window.partitionBy("user_id", "email_address").orderBy(
        F.col("message_count").desc(), F.col("correspondent_name").asc())
    return pairs.withColumn("rank", F.row_number().over(w))


def owner_recipients(messages: DataFrame, recipients: DataFrame, identities: DataFrame) -> DataFrame:
    """Distinct lower-cased addresses the owner has written to.

    A message is the owner's when its sender equals one of the tenant's own
    addresses exactly.  Messages and recipients pair on (user_id, message_id).
    """
    own = (identities.where(F.col("email").isNotNull())
           .select("user_id", F.col("email").alias("from_email_address")).distinct())
    sent = (messages.select("user_id", "message_id", "from_email_address")
            .join(own, on=["user_id", "from_email_address"], how="left_semi")
            .select("user_id", "message_id"))
    return (recipients.select("user_id", "message_id", "recipient_email_address")
            .join(sent, on=["user_id", "message_id"], how="left_semi")
            .select("user_id", F.lower("recipient_email_address").alias("email_address"))
            .distinct())


def ranked_name_pairs(ranked_pairs: DataFrame, owner_recips: DataFrame) -> DataFrame:
    """Ranked names only for addresses the owner wrote to (ranks unchanged)."""
    return ranked_pairs.join(owner_recips, on=["user_id", "email_address"], how="left_semi")


def owner_addresses(identities: DataFrame) -> DataFrame:
    """The tenant's own addresses, lower-cased and deduplicated."""
    return (identities.where(F.col("email").isNotNull())
            .select("user_id", F.lower("email").alias("email_address")).distinct())


def top_name_per_address(pairs: DataFrame) -> DataFrame:
    """The rank-1 name of each address: most used, then the smaller name.

    An aggregation (map-side combined) instead of a ranking window: the
    minimum of (-count, name) is the first row of the ranking order.
    """
    best = F.min(F.struct((-F.col("message_count")).alias("k"),
                          F.col("correspondent_name").alias("n")))
    return (pairs.groupBy("user_id", "email_address").agg(best.alias("_b"))
            .select("user_id", "email_address", F.col("_b.n").alias("correspondent_name")))


def owner_name_pairs(identities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each tenant's own addresses under the account's real name; nameless accounts give none."""
    names = (accounts.where(F.col("real_name").isNotNull())
             .select(F.col("id").alias("user_id"), F.col("real_name").alias("correspondent_name")))
    return (owner_addresses(identities).join(names, on="user_id", how="inner")
            .select("user_id", "email_address", "correspondent_name"))


def best_names(owner_pairs: DataFrame, identities: DataFrame, accounts: DataFrame) -> DataFrame:
    """One best display name per correspondent address.

    ``owner_pairs`` are the name pairs of addresses the owner wrote to.  The
    owner's own addresses carry the account's real name; every other address
    carries its rank-1 name.
    """
    others = (top_name_per_address(owner_pairs)
              .join(owner_addresses(identities), on=["user_id", "email_address"], how="left_anti"))
    return owner_name_pairs(identities, accounts).unionByName(others)


def correspondent_ids(best: DataFrame) -> DataFrame:
    """Ids 1..n per tenant in ascending code-point order of the names."""
    names = best.select("user_id", "correspondent_name").distinct()
    return ordinal_ids(names, ["user_id"], "correspondent_name", "correspondent_id") \
        .select("user_id", "correspondent_name", "correspondent_id")


def directory(best: DataFrame, ids: DataFrame) -> DataFrame:
    """Every correspondent address with its correspondent's id and name."""
    return (best.join(ids, on=["user_id", "correspondent_name"], how="inner")
            .select("user_id", "correspondent_id", "correspondent_name", "email_address"))


def correspondent_by_name(ids: DataFrame, name: str) -> DataFrame:
    """Exact, case-sensitive lookup of a correspondent id by name."""
    return ids.where(F.col("correspondent_name") == F.lit(name)) \
        .select("user_id", "correspondent_id", "correspondent_name")


def all_correspondents(dir_df: DataFrame) -> DataFrame:
    """The address book, ordered by name then address."""
    return dir_df.select("user_id", "correspondent_id", "correspondent_name", "email_address") \
        .orderBy("correspondent_name", "email_address")


def correspondent_address_groups(dir_df: DataFrame) -> DataFrame:
    """One row per correspondent with its sorted address list and count."""
    return (dir_df.groupBy("user_id", "correspondent_id", "correspondent_name")
            .agg(F.sort_array(F.collect_list("email_address")).alias("addresses"),
                 F.count(F.lit(1)).alias("address_count")))


def comma_name_audit(messages: DataFrame) -> DataFrame:
    """Distinct sender names with a comma: does the rule match, and its result."""
    name = F.col("from_real_name")
    return (messages.where(name.contains(","))
            .select("user_id", name.alias("real_name")).distinct()
            .select("user_id", "real_name",
                    F.when(matches_last_first(F.col("real_name")), 1).otherwise(0)
                    .cast("int").alias("match_count"),
                    rewrite_last_first(F.col("real_name")).alias("rewritten"))
            .orderBy("real_name"))


def search_name_pairs(sender_pairs: DataFrame, text: str) -> DataFrame:
    """Sender pairs whose (lower-case) address contains ``text``, case-sensitively."""
    return sender_pairs.where(F.col("email_address").contains(F.lit(text))) \
        .orderBy("email_address")


def raw_sender_name_counts(messages: DataFrame) -> DataFrame:
    """(address, name) counts over all messages, no rewrite and no filter."""
    addr = F.col("from_email_address")
    return (messages
            .select("user_id", F.lower(addr).alias("email_address"),
                    display_name(F.col("from_real_name"), addr, rewrite=False)
                    .alias("correspondent_name"))
            .groupBy("user_id", "email_address", "correspondent_name")
            .agg(F.count(F.lit(1)).alias("message_count")))


def raw_recipient_name_counts(messages: DataFrame, recipients: DataFrame) -> DataFrame:
    """(address, name) counts of recipients whose message is loaded."""
    addr = F.col("recipient_email_address")
    loaded = messages.select("user_id", "message_id")
    return (recipients
            .join(loaded, on=["user_id", "message_id"], how="left_semi")
            .select("user_id", F.lower(addr).alias("email_address"),
                    display_name(F.col("recipient_real_name"), addr, rewrite=False)
                    .alias("correspondent_name"))
            .groupBy("user_id", "email_address", "correspondent_name")
            .agg(F.count(F.lit(1)).alias("message_count")))


def sample_name_counts(counts: DataFrame, fraction: float = 0.01, n: int = 100,
                       seed: int = 17) -> DataFrame:
    """Bernoulli sample of the counts (each row kept with ``fraction``), at most ``n``.

    The keep decision is a hash of the row and the seed, so the same seed
    gives the same rows on any cluster layout and on task retries.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in counts.columns])
    u = (F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30))
    kept = counts.where(u < F.lit(fraction)).withColumn("_u", u)
    return kept.orderBy("_u", *counts.columns).limit(n).drop("_u")


def normalize_sender_names(messages: DataFrame) -> DataFrame:
    """Sender names with the 'Last, First' rule applied, addresses as written."""
    return messages.select("user_id", "message_id",
                           rewrite_last_first(F.col("from_real_name")).alias("from_real_name"),
                           "from_email_address")


def normalize_recipient_names(recipients: DataFrame) -> DataFrame:
    """Recipient names with the 'Last, First' rule applied, addresses as written."""
    return recipients.select(
        "user_id", "message_id",
        rewrite_last_first(F.col("recipient_real_name")).alias("recipient_real_name"),
        "recipient_email_address")


def directory_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Each address of the later directory with its id and name in both.

    ``change`` is added, renamed or kept.  Ids follow the order of names, so a
    kept address may have a new one; data stored with the old id can be moved
    to the new one by this table.
    """
    old = earlier.select("user_id", "email_address", F.col("correspondent_id").alias("old_correspondent_id"),
                         F.col("correspondent_name").alias("old_correspondent_name"))
    change = (F.when(F.col("old_correspondent_id").isNull(), "added")
              .when(F.col("old_correspondent_name") != F.col("correspondent_name"), "renamed").otherwise("kept"))
    return later.join(old, on=["user_id", "email_address"], how="left").select(
        "user_id", "email_address", change.alias("change"), "old_correspondent_id", "old_correspondent_name",
        "correspondent_id", "correspondent_name")
