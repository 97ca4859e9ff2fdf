"""Maintenance jobs checked against brute-force counts, and series properties."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from golden import write_golden
from correspond.operators import correspondent, maintenance
from correspond.plans import derived, jobs, table_jobs
from correspond.plans.mailbox import Mailbox
from correspond.sources.tables import read_table


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, os.path.join(str(tmp_path_factory.mktemp("golden")), "tables"))


def test_purge_leaves_other_tenants_whole(spark, scratch_dir):
    folder = data_dir("sf0.001")
    gone = spark.createDataFrame([(1,)], "user_id long")
    out = table_jobs.tenant_purge(spark, folder, tenants=gone, out=scratch_dir)
    left = {r.table_name: r.rows_left for r in out.collect()}
    for name in ("messages", "recipients", "raw_headers", "listings", "failures", "syncs",
                 "identities"):
        t = read_table(spark, folder, name)
        assert left[name] == t.where(F.col("user_id").isNull() | (F.col("user_id") != 1)).count()
    acc = read_table(spark, folder, "accounts")
    assert left["accounts"] == acc.where(F.col("id") != 1).count()
    stored = spark.read.parquet(os.path.join(scratch_dir, "messages"))
    assert stored.where("user_id = 1").count() == 0


def test_tenant_scan_keeps_columns_and_repeats(spark):
    folder = data_dir("sf0.001")
    chosen = spark.createDataFrame([(2,), (3,)], "user_id long")
    got = table_jobs.tenant_scan(spark, folder, tenants=chosen)
    m = read_table(spark, folder, "messages")
    assert got.columns == m.columns
    assert got.count() == m.where(F.col("user_id").isin(2, 3)).count()


def test_derived_rebuild_counts(spark, golden):
    summary = {r.user_id: r for r in table_jobs.derived_rebuild(spark, golden).collect()}
    assert (summary[1].correspondents, summary[1].addresses) == (3, 5)
    assert (summary[1].inbound, summary[1].outbound) == (2, 4)


def test_stale_refresh_rebuilds_only_stale_tenants(spark, golden, scratch_dir):
    mb = Mailbox.from_folder(spark, golden)
    store = os.path.join(scratch_dir, "directory")
    derived.save_directory(mb.computed_directory, store)
    fresh_time = dt.datetime(2015, 1, 9, 12, 30)
    accounts = maintenance.stamp_accounts(
        mb.accounts, spark.createDataFrame([(2,)], "user_id long"), fresh_time)
    mb2 = Mailbox(mb.messages, mb.recipients, accounts, mb.identities)
    r = derived.refresh_stale(mb2, store, "2015-01-09 13:00:00")
    assert [x.user_id for x in r.summary.collect()] == [1]
    stored = derived.read_directory(spark, store)
    assert stored.where("user_id = 2").count() == 2
    assert stored.where("user_id = 1").count() == 5
    stamped = {a.id: a.updated_derived_tables for a in r.accounts.collect()}
    assert stamped[1] == dt.datetime(2015, 1, 9, 13, 0) and stamped[2] == fresh_time


def test_weekly_and_monthly_totals_equal_dated_daily_totals(spark):
    folder = data_dir("sf0.01")
    mb = Mailbox.from_folder(spark, folder)
    name = jobs.busiest_correspondent(mb)
    daily = correspondent.correspondent_daily(mb.inbound, mb.outbound, name)
    dated = daily.where(F.col("dt").isNotNull()).agg(F.sum("messages_sent"),
                                                     F.sum("messages_received")).first()
    for bucketed in (correspondent.correspondent_weekly(daily),
                     correspondent.correspondent_monthly(daily)):
        total = bucketed.agg(F.sum("messages_sent"), F.sum("messages_received")).first()
        assert tuple(total) == tuple(dated)


def test_restricted_mailbox_gives_the_same_correspondent_counts(spark):
    folder = data_dir("sf0.01")
    mb = Mailbox.from_folder(spark, folder)
    name = jobs.busiest_correspondent(mb)
    full = correspondent.correspondent_daily(mb.inbound, mb.outbound, name)
    one = mb.restricted_to(name)
    cut = correspondent.correspondent_daily(one.inbound, one.outbound, name)
    assert collections.Counter(full.collect()) == collections.Counter(cut.collect())


def test_purge_drops_progress_of_removed_accounts(spark, scratch_dir):
    folder = data_dir("sf0.001")
    gone = spark.createDataFrame([(1,)], "user_id long")
    out = table_jobs.tenant_purge(spark, folder, tenants=gone, out=scratch_dir)
    left = {r.table_name: r.rows_left for r in out.collect()}
    uids = {r.uid for r in read_table(spark, folder, "identities").where("user_id = 1").collect()}
    events = read_table(spark, folder, "progress_events") \
        .withColumn("u", F.get_json_object("payload", "$.tenant_uid")).collect()
    assert left["progress_events"] == sum(1 for e in events if e.u not in uids)


def test_report_bundle_holds_the_reports(spark, golden):
    bundle = table_jobs.report_bundle(spark, golden, as_of="2015-01-10")
    kinds = {r.report for r in bundle.select("report").distinct().collect()}
    assert kinds <= {"top_correspondents", "owed_mail", "lost_touch", "top_series"}
    owed = bundle.where("report = 'owed_mail' AND user_id = 1").collect()
    assert [r.correspondent_name for r in owed] == ["Ada Stone"]
