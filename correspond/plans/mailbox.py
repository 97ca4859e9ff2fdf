"""The ``Mailbox`` facade: base tables plus lazily derived DataFrames.

A ``Mailbox`` wraps the fact tables (messages, recipients) and the account
tables (accounts, identities) of any number of tenants.  Derived relations
(the directory, resolved views, daily activity) are built once per instance
as DataFrame plans; nothing is computed until an action runs.  Reports take
what they need from here, so a job that asks for several reports shares one
plan for the directory.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from correspond.functions.persist import materialize
from correspond.operators import activity, identity, reports, series
from correspond.sources.tables import read_table


# Largest directory (rows) shipped whole to every task as a broadcast.
BROADCAST_DIRECTORY_ROWS = 1_000_000


@dataclass
class Mailbox:
    messages: DataFrame
    recipients: DataFrame
    accounts: DataFrame
    identities: DataFrame
    stored_directory: DataFrame | None = field(default=None)
    flagged_override: DataFrame | None = field(default=None)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Mailbox":
        """Read the four tables from ``<folder>/<name>.parquet``."""
        return cls(
            messages=read_table(spark, folder, "messages"),
            recipients=read_table(spark, folder, "recipients"),
            accounts=read_table(spark, folder, "accounts"),
            identities=read_table(spark, folder, "identities"),
        )

    @classmethod
    def from_clustered(cls, spark: SparkSession, messages_table: str, recipients_table: str,
                       folder: str, stored_directory: DataFrame | None = None) -> "Mailbox":
        """Facts from bucketed catalog tables (``write_clustered_facts``), account
        tables from ``<folder>``; joins on the message key then read matching
        buckets without a shuffle."""
        return cls(
            messages=spark.table(messages_table),
            recipients=spark.table(recipients_table),
            accounts=read_table(spark, folder, "accounts"),
            identities=read_table(spark, folder, "identities"),
            stored_directory=stored_directory,
        )

    # -- identity resolution -------------------------------------------------
    @cached_property
    def sender_pairs(self) -> DataFrame:
        return identity.sender_name_pairs(self.messages)

    @cached_property
    def recipient_pairs(self) -> DataFrame:
        return identity.recipient_name_pairs(self.recipients)

    @cached_property
    def recipient_only_addresses(self) -> DataFrame:
        return identity.recipient_only_addresses(self.recipient_pairs, self.sender_pairs)

    @cached_property
    def recipient_only_pairs(self) -> DataFrame:
        return identity.recipient_only_name_pairs(self.recipient_pairs, self.sender_pairs)

    @cached_property
    def all_pairs(self) -> DataFrame:
        return identity.all_name_pairs(self.sender_pairs, self.recipient_only_pairs)

    @cached_property
    def ranked_all_pairs(self) -> DataFrame:
        return identity.rank_name_pairs(self.all_pairs)

    @cached_property
    def owner_recipients(self) -> DataFrame:
        return identity.owner_recipients(self.messages, self.recipients, self.identities)

    @cached_property
    def owner_pairs(self) -> DataFrame:
        """Name pairs of the addresses the owner wrote to."""
        return self.all_pairs.join(self.owner_recipients, on=["user_id", "email_address"],
                                   how="left_semi")

    @cached_property
    def ranked_pairs(self) -> DataFrame:
        """Ranked names of the addresses the owner wrote to.

        The ranks need only those addresses' own names, so the restriction
        is applied before ranking; it does not change any rank.
        """
        return identity.rank_name_pairs(self.owner_pairs)

    @cached_property
    def best_names(self) -> DataFrame:
        return identity.best_names(self.owner_pairs, self.identities, self.accounts)

    @cached_property
    def correspondent_ids(self) -> DataFrame:
        return identity.correspondent_ids(self.best_names)

    @cached_property
    def computed_directory(self) -> DataFrame:
        """The directory, computed once per mailbox and materialised.

        Every resolved view joins it, so it is cut from its lineage instead
        of being re-derived in each branch of a job.
        """
        return materialize(identity.directory(self.best_names, self.correspondent_ids))

    @property
    def directory(self) -> DataFrame:
        """The stored directory when one was attached, else the computed one."""
        if self.stored_directory is not None:
            return self.stored_directory
        return self.computed_directory

    @cached_property
    def directory_ids(self) -> DataFrame:
        """(user_id, correspondent_name, correspondent_id) of the directory in use."""
        return self.directory.select("user_id", "correspondent_name", "correspondent_id") \
            .distinct()

    # -- resolved views ------------------------------------------------------
    @cached_property
    def flagged_directory(self) -> DataFrame:
        """The directory with the owner flag of each address.

        The directory is the lookup side of every fact join.  It is counted
        once (it is stored or checkpointed, so this is cheap) and marked for
        broadcast only when it has at most ``BROADCAST_DIRECTORY_ROWS`` rows;
        a larger directory is joined by shuffle, where adaptive execution
        splits partitions swollen by hot addresses.
        """
        flagged = self.flagged_override if self.flagged_override is not None \
            else activity.flag_owner(self.directory, self.accounts)
        if flagged.count() <= BROADCAST_DIRECTORY_ROWS:
            return F.broadcast(flagged)
        return flagged

    def restricted_to(self, name: str) -> "Mailbox":
        """A view of this mailbox resolving only ``name`` and the owner.

        Reports about one correspondent need no other directory rows; with
        the directory cut down first, the fact joins meet a tiny lookup
        instead of every correspondent.  Counts involving ``name`` are
        unchanged.
        """
        flagged = self.flagged_directory.where(
            (F.col("correspondent_name") == F.lit(name)) | F.col("is_owner"))
        return Mailbox(self.messages, self.recipients, self.accounts, self.identities,
                       stored_directory=self.directory, flagged_override=flagged)

    @cached_property
    def owners(self) -> DataFrame:
        """(user_id, owner_id): each tenant's own correspondent id, for callers
        that report on the owner; the resolved views use the directory flag."""
        return activity.owner_ids(self.directory_ids, self.accounts)

    @cached_property
    def resolved_messages(self) -> DataFrame:
        return activity.resolved_messages(self.messages, self.flagged_directory)

    @cached_property
    def resolved_edges(self) -> DataFrame:
        return activity.resolved_edges(self.messages, self.recipients, self.flagged_directory)

    @cached_property
    def inbound(self) -> DataFrame:
        return activity.inbound_messages(self.messages, self.recipients, self.flagged_directory)

    @cached_property
    def outbound(self) -> DataFrame:
        return activity.outbound_edges(self.messages, self.recipients, self.flagged_directory)

    @cached_property
    def activity(self) -> DataFrame:
        """Outbound edges and inbound messages as one table of counted events."""
        return activity.activity(self.inbound, self.outbound)

    # -- activity ------------------------------------------------------------
    @cached_property
    def daily_sent(self) -> DataFrame:
        return activity.daily_sent(self.outbound)

    @cached_property
    def daily_received(self) -> DataFrame:
        return activity.daily_received(self.inbound)

    @cached_property
    def daily_exchanged(self) -> DataFrame:
        return activity.daily_exchanged(self.activity)

    @cached_property
    def first_last_received(self) -> DataFrame:
        return activity.first_last_received(self.inbound)

    @cached_property
    def first_last_sent(self) -> DataFrame:
        return activity.first_last_sent(self.outbound)

    def exchanged_since(self, start: str) -> DataFrame:
        return activity.exchanged_since(self.daily_exchanged, start)

    @cached_property
    def date_range(self) -> DataFrame:
        return activity.mailbox_date_range(self.messages)

    # -- series --------------------------------------------------------------
    @cached_property
    def dense_grid(self) -> DataFrame:
        return series.dense_daily_grid(self.daily_exchanged, self.date_range)

    @cached_property
    def trailing(self) -> DataFrame:
        return series.mailbox_trailing_series(self.daily_exchanged, self.date_range)

    def ranked_series(self, rank_from: str = "2006-01-01",
                      people: DataFrame | None = None) -> DataFrame:
        return series.mailbox_rank_series(self.daily_exchanged, self.date_range, rank_from, people)

    def top_ranked_series(self, year_start: str, rank_from: str = "2006-01-01",
                          k: int = 5) -> DataFrame:
        """Full ranked history of everyone whose rank since ``year_start`` is at most ``k``.

        They are ranked among all correspondents, but only their days are written out.
        """
        top = reports.top_people(self.exchanged_since(year_start), k)
        return self.ranked_series(rank_from, people=top)

    def peaks(self, rank_from: str = "2006-01-01") -> DataFrame:
        return series.historical_peaks(self.daily_exchanged, self.date_range, rank_from)
