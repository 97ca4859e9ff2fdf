"""Runnable jobs for files, maintenance, sync bookkeeping and quality checks.

Like ``plans.jobs``, every function takes a session and a folder of Parquet
tables.  Jobs that write (dumps, staging files, stored tables, streams) write
below a fresh folder in the session's work folder (``spark.checkpoint.dir``)
and return the rows they produced or read back; the input tables are never
modified.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from correspond.functions.persist import materialize
from correspond.operators import headers, maintenance, quality, reports, series, sync
from correspond.plans import derived, ingest
from correspond.plans.jobs import AS_OF, RANK_FROM, TOP_K, TOP_SERIES_K, one_year_start
from correspond.plans.mailbox import Mailbox
from correspond.session import scratch_path
from correspond.sources import exports, facts, snapshot, staging_csv
from correspond.sources.tables import (
    MESSAGES_SCHEMA,
    RECIPIENTS_SCHEMA,
    read_table,
    stream_path,
)
from correspond.streaming.ingest_stream import run_header_stream
from correspond.streaming.sync_state import run_sync_state_stream

AS_OF_TS = "2014-01-01 00:00:00"      # default load-time cut for as_of_scan
NOW = "2015-07-01 00:00:00"           # default run time for refresh and sync jobs


def _t(spark, folder, name):
    return read_table(spark, folder, name)


# -- scans and maintenance -----------------------------------------------------

def built_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Tenants whose base tables have been built (the default tenant set)."""
    return _t(spark, folder, "accounts").where(F.col("created_base_tables").isNotNull()) \
        .select(F.col("id").alias("user_id"))


def closed_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Tenants to remove by default: accounts never built, and identities of
    accounts that no longer exist."""
    acc = _t(spark, folder, "accounts")
    never = acc.where(F.col("created_base_tables").isNull()).select(F.col("id").alias("user_id"))
    orphans = (_t(spark, folder, "identities").select("user_id")
               .join(acc.select(F.col("id").alias("user_id")), on="user_id", how="left_anti"))
    return never.unionByName(orphans).where(F.col("user_id").isNotNull()).distinct()


def tenant_scan(spark, folder, tenants: DataFrame | None = None):
    tenants = tenants if tenants is not None else built_tenants(spark, folder)
    return maintenance.tenant_scan(_t(spark, folder, "messages"), tenants)


def as_of_scan(spark, folder, ts: str = AS_OF_TS):
    return maintenance.as_of_scan(_t(spark, folder, "messages"), ts)


def tenant_purge(spark, folder, tenants: DataFrame | None = None, out: str | None = None,
                 directory: str | None = None):
    """Rewrite every table without the chosen tenants; report rows left per table.

    The tenants also leave the stored directory at ``directory``, which is
    built first if none is given.
    """
    tenants = materialize(tenants if tenants is not None else closed_tenants(spark, folder))
    out = out or scratch_path(spark, "purged")
    if directory is None:
        directory = os.path.join(out, "directory")
        derived.save_directory(Mailbox.from_folder(spark, folder).computed_directory, directory)
    derived.replace_tenants(directory, tenants)
    identities = _t(spark, folder, "identities")
    plans = {}
    for name in ("messages", "recipients", "raw_headers", "listings", "failures", "syncs",
                 "identities"):
        plans[name] = maintenance.without_tenants(_t(spark, folder, name), tenants)
    plans["accounts"] = maintenance.without_tenants(_t(spark, folder, "accounts"),
                                                    tenants, key="id")
    plans["progress_events"] = maintenance.progress_without_tenants(
        _t(spark, folder, "progress_events"), identities, tenants)
    for name, df in plans.items():
        df.write.mode("errorifexists").parquet(os.path.join(out, name))
    result = None
    for name in plans:
        c = spark.read.parquet(os.path.join(out, name)).agg(F.count(F.lit(1)).alias("rows_left")) \
            .select(F.lit(name).alias("table_name"), "rows_left")
        result = c if result is None else result.unionByName(c)
    return result


def _replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store a table in place of the one at ``path``, which ``df`` may have been computed from."""
    materialize(df).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def derived_rebuild(spark, folder, now: str = NOW, out: str | None = None, table: str | None = None):
    """Rebuild every tenant's derived data; accounts are stamped once all of it is stored.

    The directory becomes the catalog table ``table`` with new statistics.
    """
    out = out or scratch_path(spark, "derived")
    directory = os.path.join(out, "directory")
    r = derived.rebuild_derived(Mailbox.from_folder(spark, folder), directory, now)
    derived.register_directory(spark, directory, table or f"directory_{uuid.uuid4().hex[:12]}")
    summary = _replace_table(r.summary, os.path.join(out, "summary"))
    _replace_table(r.accounts, os.path.join(out, "accounts"))
    return summary


def directory_rebuild(spark, folder, path: str | None = None):
    """Store the directory in place of the one at ``path`` and return it as stored."""
    path = path or scratch_path(spark, "directory")
    derived.save_directory(Mailbox.from_folder(spark, folder).computed_directory, path)
    return derived.read_directory(spark, path)


def stale_derived_refresh(spark, folder, now: str = NOW, out: str | None = None):
    """Refresh the stale tenants' rows of the directory stored in ``out``; stamp their accounts."""
    out = out or scratch_path(spark, "derived")
    r = derived.refresh_stale(Mailbox.from_folder(spark, folder), os.path.join(out, "directory"), now)
    _replace_table(r.accounts, os.path.join(out, "accounts"))
    return r.summary


def fact_repair(spark, folder, path: str | None = None):
    """Add both fact tables to the dataset at ``path``, repair it, and return its messages."""
    path = path or scratch_path(spark, "facts")
    facts.write_load(spark, path, {name: _t(spark, folder, name) for name in ("messages", "recipients")}, "tables")
    facts.repair_facts(spark, path)
    return facts.read_facts(spark, path, "messages")


def header_reparse(spark, folder, path: str | None = None):
    """Add both fact tables to the dataset at ``path``, correct them by the landed headers, return the messages."""
    path = path or scratch_path(spark, "facts")
    facts.write_load(spark, path, {name: _t(spark, folder, name) for name in ("messages", "recipients")}, "tables")
    parsed = headers.extract(_t(spark, folder, "raw_headers"))
    facts.reparse_facts(spark, path, headers.winning_records(parsed.where(F.col("message_id").isNotNull())))
    return facts.read_facts(spark, path, "messages")


# -- files -----------------------------------------------------------------------

def snapshot_export(spark, folder, out: str | None = None):
    out = out or scratch_path(spark, "snapshot")
    result = None
    for name in ("messages", "recipients"):
        path = os.path.join(out, name)
        snapshot.export_snapshot(_t(spark, folder, name), path)
        n = snapshot.read_records(spark, snapshot.manifest_parts(spark, path)) \
            .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        result = n if result is None else result.unionByName(n)
    return result


def snapshot_read(spark, folder):
    out = scratch_path(spark, "snapshot")
    files = snapshot.export_snapshot(_t(spark, folder, "messages"), out)
    return snapshot.read_snapshot(spark, files, MESSAGES_SCHEMA)


def snapshot_restore(spark, folder):
    out = scratch_path(spark, "snapshot")
    snapshot.export_snapshot(_t(spark, folder, "messages"), out)
    return snapshot.restore_snapshot(spark, out, MESSAGES_SCHEMA,
                                     scratch_path(spark, "restored_messages"))


def result_compare(spark, folder):
    """Messages against their dump-and-restore round trip."""
    a = _t(spark, folder, "messages")
    b = snapshot_restore(spark, folder)
    return quality.result_compare(a, b)


def _staging(spark, folder):
    out = scratch_path(spark, "staging")
    m_path, r_path = staging_csv.staging_folders(out)
    m_counts = staging_csv.write_staging_csv(_t(spark, folder, "messages"), m_path)
    r_counts = staging_csv.write_staging_csv(_t(spark, folder, "recipients"), r_path)
    return out, m_counts, r_counts


def staging_csv_export(spark, folder):
    _, m_counts, r_counts = _staging(spark, folder)
    return (m_counts.select(F.lit("messages").alias("table_name"), "user_id", "created_at", "rows")
            .unionByName(r_counts.select(F.lit("recipients").alias("table_name"), "user_id",
                                         "created_at", "rows")))


def staging_csv_load(spark, folder):
    """Load staged files and store both fact tables as one load."""
    out, _, _ = _staging(spark, folder)
    m_path, r_path = staging_csv.staging_folders(out)
    msgs = staging_csv.read_staging_csv(spark, m_path, MESSAGES_SCHEMA)
    recs = staging_csv.read_staging_csv(spark, r_path, RECIPIENTS_SCHEMA)
    path = scratch_path(spark, "loaded")
    facts.write_load(spark, path, {"messages": msgs, "recipients": recs})
    return facts.read_facts(spark, path, "messages")


def load_error_report(spark, folder, n: int = 10):
    out, _, _ = _staging(spark, folder)
    m_path, r_path = staging_csv.staging_folders(out)
    errors = staging_csv.load_errors(
        staging_csv.read_staging_text(spark, m_path, MESSAGES_SCHEMA), MESSAGES_SCHEMA,
        staging_csv.MESSAGE_LIMITS).unionByName(staging_csv.load_errors(
            staging_csv.read_staging_text(spark, r_path, RECIPIENTS_SCHEMA), RECIPIENTS_SCHEMA,
            staging_csv.RECIPIENT_LIMITS))
    return staging_csv.load_error_report(errors, n)


def clustered_fact_write(spark, folder, buckets: int | None = None):
    m_name, _ = exports.write_clustered_facts(_t(spark, folder, "messages"),
                                              _t(spark, folder, "recipients"),
                                              scratch_path(spark, "clustered"), buckets)
    return spark.table(m_name)


def result_json_export(spark, folder):
    out = scratch_path(spark, "report_json")
    exports.export_result_json(Mailbox.from_folder(spark, folder).daily_exchanged, out)
    return exports.read_result_json(spark, out)


# -- quality ---------------------------------------------------------------------

def primary_key_check(spark, folder):
    return quality.primary_key_check(_t(spark, folder, "messages"), ["user_id", "message_id"],
                                     "messages")


def lower_case_check(spark, folder):
    return quality.lower_case_check(_t(spark, folder, "recipients"), "recipient_email_address")


def duplicate_rows(spark, folder):
    return quality.duplicate_rows(_t(spark, folder, "messages"), ["user_id", "message_id"])


def invariant_report(spark, folder):
    mb = Mailbox.from_folder(spark, folder)
    path = scratch_path(spark, "directory")
    derived.save_directory(mb.computed_directory, path)
    relations = {
        "messages": mb.messages,
        "correspondent_ids": mb.correspondent_ids,
        "sender_name_pairs": mb.sender_pairs,
        "recipient_only_addresses": mb.recipient_only_addresses,
        "recipient_only_name_pairs": mb.recipient_only_pairs,
        "owner_recipients": mb.owner_recipients,
        "all_name_pairs": mb.all_pairs,
        "best_names": mb.best_names,
        "directory_rebuild": mb.computed_directory,
        "stored_emails": derived.read_directory(spark, path),
    }
    return quality.invariant_report(mb.messages, relations)


# -- sync bookkeeping -------------------------------------------------------------

def listing_parse(spark, folder):
    return sync.listing_parse(_t(spark, folder, "listings"), _t(spark, folder, "syncs"))


def missing_messages(spark, folder):
    return sync.missing_messages(listing_parse(spark, folder), _t(spark, folder, "messages"),
                                 _t(spark, folder, "failures"))


def sync_batches(spark, folder, size: int = 1000):
    return sync.sync_batches(missing_messages(spark, folder), size)


def sync_progress(spark, folder, size: int = 1000):
    missing = missing_messages(spark, folder)
    cursors = sync.listing_cursors(_t(spark, folder, "listings"), _t(spark, folder, "syncs"))
    return sync.sync_progress(cursors, sync.sync_batches(missing, size), missing,
                              _t(spark, folder, "messages"), size)


def uid_spans(spark, folder, span_adjacent: bool = False):
    return sync.uid_spans(sync_batches(spark, folder), span_adjacent)


def uid_span_strings(spark, folder):
    return sync.uid_span_strings(uid_spans(spark, folder, False))


def sync_audit(spark, folder):
    return sync.sync_audit(*[_t(spark, folder, name) for name in ("listings", "messages", "failures", "syncs")])


def sync_state_stream(spark, folder):
    return run_sync_state_stream(spark, stream_path(folder, "progress_events"), _t(spark, folder, "identities"),
                                 scratch_path(spark, "sync_state"), scratch_path(spark, "sync_state_checkpoint"))


def sync_status_report(spark, folder):
    state = sync.sync_state(_t(spark, folder, "progress_events"), _t(spark, folder, "identities"))
    return sync.sync_status_report(_t(spark, folder, "accounts"), state)


def stale_syncs(spark, folder, now: str = NOW):
    """Sync rows due for a request, stamped; the stamped table is stored too."""
    syncs = _t(spark, folder, "syncs")
    _replace_table(sync.stamp_requests(syncs, now), scratch_path(spark, "syncs"))
    return sync.stale_syncs(syncs, now)


def header_stream_ingest(spark, folder):
    return run_header_stream(spark, stream_path(folder, "raw_headers"), scratch_path(spark, "stream_facts"), scratch_path(spark, "stream_checkpoint"),
                             _t(spark, folder, "messages"), _t(spark, folder, "failures"))


# -- composed runs ------------------------------------------------------------------

def report_bundle(spark, folder, as_of: str = AS_OF):
    """The home reports for all tenants in one job, in long form.

    One directory and one daily-activity plan feed all four reports; each
    report row is kept as JSON in ``detail``.
    """
    mb = Mailbox.from_folder(spark, folder)
    top = reports.top_correspondents(mb.activity, one_year_start(as_of), TOP_K)
    stats = reports.correspondent_stats(mb.activity, mb.peaks(RANK_FROM), as_of,
                                        one_year_start(as_of))
    owed = reports.owed_mail(reports.owed_mail_detail(stats))
    lost = reports.lost_touch(reports.rank_drop(stats, as_of))
    top_series = series.series_by_correspondent(
        mb.top_ranked_series(one_year_start(as_of), RANK_FROM, TOP_SERIES_K))

    def long(df, name):
        rest = [c for c in df.columns if c not in ("user_id", "correspondent_name")]
        return df.select("user_id", F.lit(name).alias("report"), "correspondent_name",
                         F.to_json(F.struct(*rest)).alias("detail"))
    return (long(top, "top_correspondents").unionByName(long(owed, "owed_mail"))
            .unionByName(long(lost, "lost_touch"))
            .unionByName(long(top_series, "top_series")))


def nightly_refresh(spark, folder, now: str = NOW, place: str | None = None):
    """Ingest landed headers, refresh stale tenants, update sync state, rerun reports.

    ``place`` is the folder that lasts from night to night: the mail loaded so
    far beside the folder's own, the directory, the sync state and the stamped
    accounts.  The accounts come last, so a run that breaks off is repeated the
    next night.

    Returns one summary row per tenant touched: mail appended, whether its
    derived data was rebuilt, its sync status and its top-correspondent rows.
    """
    place = place or scratch_path(spark, "nightly")
    loaded_mail, directory, stamps, states = (os.path.join(place, n) for n in ("facts", "directory", "accounts", "sync_state"))
    tables = {name: _t(spark, folder, name) for name in ("messages", "recipients", "failures", "accounts", "identities")}
    loaded = ingest.ingest_into_facts(_t(spark, folder, "raw_headers"), loaded_mail, tables["messages"],
                                      tables["failures"], load_time=now)
    stamped = facts.read_dataset(spark, stamps, tables["accounts"].schema)
    accounts = tables["accounts"].join(stamped, on="id", how="left_anti").unionByName(
        stamped.join(tables["accounts"], on="id", how="left_semi"))
    mb = Mailbox(tables["messages"].unionByName(facts.read_facts(spark, loaded_mail, "messages")),
                 tables["recipients"].unionByName(facts.read_facts(spark, loaded_mail, "recipients")),
                 accounts, tables["identities"])
    affected = maintenance.stale_tenants(accounts, mb.messages, now).unionByName(loaded.messages.select("user_id"))
    if derived.read_directory(spark, directory).isEmpty():
        affected = materialize(mb.messages.select("user_id").distinct())  # the first night builds everyone's
        derived.save_directory(mb.computed_directory, directory)
    else:
        affected = materialize(affected.distinct())
        derived.replace_tenants(directory, affected, derived.of_tenants(mb, affected).computed_directory)
    chosen = derived.of_tenants(mb, affected)
    chosen.stored_directory = derived.read_directory(spark, directory)
    top = reports.top_correspondents(chosen.activity, one_year_start(now[:10]))
    sync_state = _replace_table(sync.sync_state(_t(spark, folder, "progress_events"), mb.identities), states)
    status = sync.sync_status_report(accounts, sync_state).select("user_id", "status_message", "percent")
    appended = loaded.messages.groupBy("user_id").agg(F.count(F.lit(1)).alias("new_messages"))
    top_n = top.groupBy("user_id").agg(F.count(F.lit(1)).alias("top_correspondents"))
    summary = materialize(
        affected.join(appended, on="user_id", how="left").join(top_n, on="user_id", how="left")
        .join(status, on="user_id", how="left")
        .select("user_id", F.coalesce("new_messages", F.lit(0)).alias("new_messages"),
                F.lit(True).alias("derived_rebuilt"), "status_message", "percent",
                F.coalesce("top_correspondents", F.lit(0)).alias("top_correspondents")))
    _replace_table(maintenance.stamp_accounts(accounts, affected, now), stamps)
    return summary
