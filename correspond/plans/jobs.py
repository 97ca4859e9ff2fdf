"""Runnable jobs: each takes a session and a folder of Parquet tables.

Every job reads the tables it needs from ``<folder>/<name>.parquet``, builds
the whole plan over all tenants and returns the result DataFrame without
running an action (except where noted: choosing a default correspondent runs
one small aggregation).  Parameters default to the values a nightly report
run uses; pass others explicitly.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from correspond.operators import activity, correspondent, identity, maintenance, relations, reports, series
from correspond.plans.mailbox import Mailbox

# Report defaults.
AS_OF = "2015-07-01"           # report date
ALL_TIME_START = "1980-01-01"  # "all time" starts here
CHANGES_FROM = "2013-09-01"    # load time of the older directory when two are compared
RANK_FROM = "2006-01-01"       # daily ranks are NULL before this day
TOP_K = 75
TOP_SERIES_K = 5
SEARCH_TEXT = "example"


def _mailbox(spark: SparkSession, folder: str) -> Mailbox:
    return Mailbox.from_folder(spark, folder)


def one_year_start(as_of: str) -> str:
    """as_of minus one calendar year as 'yyyy-MM-dd' (29 Feb -> 28 Feb)."""
    import datetime as _dt
    d = _dt.date.fromisoformat(as_of)
    try:
        return d.replace(year=d.year - 1).isoformat()
    except ValueError:
        return d.replace(year=d.year - 1, day=28).isoformat()


def busiest_correspondent(mb: Mailbox) -> str | None:
    """Name of the correspondent with the most mail exchanged over all tenants.

    Used as the default subject of the one-correspondent reports.  Ties go to
    the smaller name.  Runs one aggregation and brings back a single value.
    """
    totals = (mb.daily_exchanged.groupBy("correspondent_name")
              .agg(F.sum("messages_exchanged").alias("n")))
    row = totals.orderBy(F.col("n").desc(), F.col("correspondent_name").asc()).first()
    return None if row is None else row["correspondent_name"]


# -- identity resolution ------------------------------------------------------

def sender_name_pairs(spark, folder):
    return _mailbox(spark, folder).sender_pairs


def recipient_name_pairs(spark, folder):
    return _mailbox(spark, folder).recipient_pairs


def recipient_only_addresses(spark, folder):
    return _mailbox(spark, folder).recipient_only_addresses


def recipient_only_name_pairs(spark, folder):
    return _mailbox(spark, folder).recipient_only_pairs


def all_name_pairs(spark, folder):
    return _mailbox(spark, folder).all_pairs


def ranked_all_name_pairs(spark, folder):
    return _mailbox(spark, folder).ranked_all_pairs


def owner_recipients(spark, folder):
    return _mailbox(spark, folder).owner_recipients


def ranked_name_pairs(spark, folder):
    return _mailbox(spark, folder).ranked_pairs


def best_names(spark, folder):
    return _mailbox(spark, folder).best_names


def correspondent_ids(spark, folder):
    return _mailbox(spark, folder).correspondent_ids


def owner_profiles(spark, folder):
    mb = _mailbox(spark, folder)
    return identity.owner_profiles(mb.accounts, mb.identities)


def all_correspondents(spark, folder):
    return identity.all_correspondents(_mailbox(spark, folder).directory)


def correspondent_address_groups(spark, folder):
    return identity.correspondent_address_groups(_mailbox(spark, folder).directory)


def correspondent_lookup(spark, folder, name: str | None = None):
    mb = _mailbox(spark, folder)
    name = name if name is not None else busiest_correspondent(mb)
    return identity.correspondent_by_name(mb.directory_ids, name or "")


def comma_name_audit(spark, folder):
    return identity.comma_name_audit(_mailbox(spark, folder).messages)


def search_name_pairs(spark, folder, text: str = SEARCH_TEXT):
    return identity.search_name_pairs(_mailbox(spark, folder).sender_pairs, text)


def raw_sender_name_counts(spark, folder):
    return identity.raw_sender_name_counts(_mailbox(spark, folder).messages)


def raw_recipient_name_counts(spark, folder):
    mb = _mailbox(spark, folder)
    return identity.raw_recipient_name_counts(mb.messages, mb.recipients)


def sample_name_counts(spark, folder, fraction: float = 0.01, n: int = 100, seed: int = 17):
    counts = identity.raw_sender_name_counts(_mailbox(spark, folder).messages)
    return identity.sample_name_counts(counts, fraction, n, seed)


# -- resolved views and activity ---------------------------------------------

def resolved_messages(spark, folder):
    return _mailbox(spark, folder).resolved_messages


def resolved_edges(spark, folder):
    return _mailbox(spark, folder).resolved_edges


def inbound_messages(spark, folder):
    return _mailbox(spark, folder).inbound


def outbound_edges(spark, folder):
    return _mailbox(spark, folder).outbound


def message_count(spark, folder):
    return activity.message_count(_mailbox(spark, folder).messages)


def daily_sent(spark, folder):
    return _mailbox(spark, folder).daily_sent


def daily_received(spark, folder):
    return _mailbox(spark, folder).daily_received


def daily_exchanged(spark, folder):
    return _mailbox(spark, folder).daily_exchanged


def exchanged_since(spark, folder, start: str | None = None):
    return _mailbox(spark, folder).exchanged_since(start or one_year_start(AS_OF))


def all_time_totals(spark, folder):
    return activity.all_time_totals(_mailbox(spark, folder).daily_exchanged, ALL_TIME_START)


def received_sent_ratio(spark, folder):
    mb = _mailbox(spark, folder)
    return activity.received_sent_ratio(mb.exchanged_since(ALL_TIME_START))


def first_last_received(spark, folder):
    return _mailbox(spark, folder).first_last_received


def first_last_sent(spark, folder):
    return _mailbox(spark, folder).first_last_sent


def top_correspondents(spark, folder, start: str = ALL_TIME_START, k: int = TOP_K):
    """The flagship report: top ``k`` correspondents per tenant since ``start``."""
    mb = _mailbox(spark, folder)
    return reports.top_correspondents(mb.activity, start, k=k)


def top_correspondents_1y(spark, folder, as_of: str = AS_OF, k: int = TOP_K):
    return top_correspondents(spark, folder, start=one_year_start(as_of), k=k)


def mailbox_date_range(spark, folder):
    return _mailbox(spark, folder).date_range


# -- series and reports -------------------------------------------------------

def mailbox_calendar(spark, folder):
    return series.mailbox_calendar(_mailbox(spark, folder).date_range)


def dense_daily_grid(spark, folder):
    return _mailbox(spark, folder).dense_grid


def trailing_series(spark, folder):
    return _mailbox(spark, folder).trailing


def daily_rank_series(spark, folder, rank_from: str = RANK_FROM):
    return _mailbox(spark, folder).ranked_series(rank_from)


def historical_peaks(spark, folder, rank_from: str = RANK_FROM):
    return _mailbox(spark, folder).peaks(rank_from)


def _stats(mb: Mailbox, as_of: str) -> DataFrame:
    return reports.correspondent_stats(mb.activity, mb.peaks(RANK_FROM), as_of,
                                       one_year_start(as_of), ALL_TIME_START)


def correspondent_stats(spark, folder, as_of: str = AS_OF):
    return _stats(_mailbox(spark, folder), as_of)


def owed_mail_detail(spark, folder, as_of: str = AS_OF, max_days: int = 180):
    return reports.owed_mail_detail(_stats(_mailbox(spark, folder), as_of), max_days)


def owed_mail(spark, folder, as_of: str = AS_OF):
    return reports.owed_mail(owed_mail_detail(spark, folder, as_of))


def rank_drop(spark, folder, as_of: str = AS_OF):
    return reports.rank_drop(_stats(_mailbox(spark, folder), as_of), as_of)


def lost_touch(spark, folder, as_of: str = AS_OF, min_days: int = 60):
    return reports.lost_touch(rank_drop(spark, folder, as_of), min_days)


def top_ranked_series(spark, folder, as_of: str = AS_OF, k: int = TOP_SERIES_K):
    return reports.in_day_order(
        _mailbox(spark, folder).top_ranked_series(one_year_start(as_of), RANK_FROM, k))


def series_by_correspondent(spark, folder, as_of: str = AS_OF):
    return series.series_by_correspondent(
        _mailbox(spark, folder).top_ranked_series(one_year_start(as_of), RANK_FROM, TOP_SERIES_K))


# -- one correspondent --------------------------------------------------------

def _named(spark, folder, name):
    mb = _mailbox(spark, folder)
    return mb, (name if name is not None else busiest_correspondent(mb)) or ""


def correspondent_daily(spark, folder, name: str | None = None):
    mb, name = _named(spark, folder, name)
    one = mb.restricted_to(name)
    return correspondent.correspondent_daily(one.inbound, one.outbound, name)


def correspondent_daily_received(spark, folder, name: str | None = None):
    mb, name = _named(spark, folder, name)
    return correspondent.daily_received_from(mb.restricted_to(name).inbound, name)


def correspondent_daily_sent(spark, folder, name: str | None = None):
    mb, name = _named(spark, folder, name)
    return correspondent.daily_sent_to(mb.restricted_to(name).outbound, name)


def correspondent_weekly(spark, folder, name: str | None = None):
    return correspondent.correspondent_weekly(correspondent_daily(spark, folder, name))


def correspondent_monthly(spark, folder, name: str | None = None):
    return correspondent.correspondent_monthly(correspondent_daily(spark, folder, name))


def direction_series(spark, folder, name: str | None = None):
    return correspondent.direction_series(correspondent_weekly(spark, folder, name))


def correspondent_threads(spark, folder, name: str | None = None):
    mb, name = _named(spark, folder, name)
    return correspondent.correspondent_threads(mb.restricted_to(name).inbound, name)


def messages_from_correspondent(spark, folder, name: str | None = None):
    mb, name = _named(spark, folder, name)
    return correspondent.messages_from_correspondent(mb.restricted_to(name).inbound, name)


def owner_name_pairs(spark, folder):
    """Each tenant's own addresses under the owner's real name."""
    mb = _mailbox(spark, folder)
    return identity.owner_name_pairs(mb.identities, mb.accounts)


def distinct_senders(spark, folder):
    """Lower-cased addresses seen as senders, per tenant."""
    return identity.distinct_senders(_mailbox(spark, folder).sender_pairs)


def distinct_recipients(spark, folder):
    """Lower-cased addresses seen as recipients, per tenant."""
    return identity.distinct_recipients(_mailbox(spark, folder).recipient_pairs)


def distinct_names(spark, folder):
    """The distinct best display names per tenant, before ids are assigned."""
    return _mailbox(spark, folder).best_names.select("user_id", "correspondent_name").distinct()


def normalize_sender_names(spark, folder):
    """Sender (name, address) per message row after the 'Last, First' rewrite."""
    return identity.normalize_sender_names(_mailbox(spark, folder).messages)


def normalize_recipient_names(spark, folder):
    """Recipient (name, address) per recipient row after the 'Last, First' rewrite."""
    return identity.normalize_recipient_names(_mailbox(spark, folder).recipients)


# -- relations --------------------------------------------------------------------

def response_times(spark, folder, max_days: int = 180):
    mb = _mailbox(spark, folder)
    return relations.response_times(mb.inbound, mb.outbound, max_days)


def contact_periods(spark, folder, max_gap_days: int = 60):
    mb = _mailbox(spark, folder)
    return relations.contact_periods(mb.inbound, mb.outbound, max_gap_days)


def directory_changes(spark, folder, before: str = CHANGES_FROM, after: str = AS_OF):
    """What the mail loaded after ``before`` and up to ``after`` changed in the directory."""
    def directory(ts: str):
        mb = _mailbox(spark, folder)
        return replace(mb, messages=maintenance.as_of_scan(mb.messages, ts),
                       recipients=maintenance.as_of_scan(mb.recipients, ts)).directory
    return identity.directory_changes(directory(before), directory(after))


def awaited_mail(spark, folder, as_of: str = AS_OF):
    mb = _mailbox(spark, folder)
    return relations.awaited_mail(mb.outbound, activity.last_times(mb.activity), as_of)


def adjacent_correspondents(spark, folder):
    mb = _mailbox(spark, folder)
    return relations.adjacent_correspondents(
        mb.inbound, mb.outbound, activity.addressed_people(mb.recipients, mb.flagged_directory))


def correspondent_merges(spark, folder):
    mb = _mailbox(spark, folder)
    return relations.correspondent_merges(mb.directory, mb.sender_pairs.union(mb.recipient_pairs))
