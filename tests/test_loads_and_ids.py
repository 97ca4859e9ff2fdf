"""Loads that lose and repeat nothing, ids over many partitions, and long dumped fields.

All mail here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import functools
import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from correspond.functions.joins import attach_per_tenant
from correspond.functions.ranking import ordinal_ids
from correspond.operators import identity
from correspond.plans import derived, table_jobs
from correspond.plans.ingest import LISTED_TENANTS, ingest_into_facts, possibly_loaded
from correspond.plans.mailbox import Mailbox
from correspond.sources import snapshot
from correspond.sources.tables import FAILURES_SCHEMA, MESSAGES_SCHEMA, RAW_HEADERS_SCHEMA, RECIPIENTS_SCHEMA

LANDED = dt.datetime(2015, 1, 2, 3, 4, 5)


def records(spark, *rows):
    """Landed records from (message number, readable) pairs."""
    made = []
    for number, readable in rows:
        name = "Ann" if readable else "=?x-unknown?q?Ann?="
        values = {"user_id": 1, "uid": "g1", "landed_at": LANDED,
                  "envelope": f"1 (X-GM-MSGID {number} X-GM-THRID {number} UID {number})",
                  "header_block": f"From: {name} <ann@example.com>\r\nTo: b@example.com\r\n\r\n"}
        made.append(tuple(values[f.name] for f in RAW_HEADERS_SCHEMA.fields))
    return spark.createDataFrame(made, RAW_HEADERS_SCHEMA)


def empty(spark):
    return (spark.createDataFrame([], MESSAGES_SCHEMA), spark.createDataFrame([], FAILURES_SCHEMA))


def ids(df):
    return sorted(r.message_id for r in df.collect())


def test_rerun_logs_no_failure_twice(spark, scratch_dir):
    store = os.path.join(scratch_dir, "facts")
    raw = records(spark, (4, False), (5, False), (5, False), (6, True))
    first = ingest_into_facts(raw, store, *empty(spark), load_time=LANDED)
    assert (ids(first.messages), ids(first.failures)) == (["6"], ["4", "5"])
    again = ingest_into_facts(raw, store, *empty(spark), load_time=LANDED)
    assert again.messages.count() == again.recipients.count() == again.failures.count() == 0


def test_ids_need_no_shared_shuffle(spark):
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        n = 2_000_000
        names = spark.range(n).select(F.lit(1).alias("user_id"),
                                      F.sha1(F.col("id").cast("string")).alias("name"))
        got = ordinal_ids(names, ["user_id"], "name", "n").agg(
            F.countDistinct("n"), F.min("n"), F.max("n")).first()
        assert tuple(got) == (n, 1, n)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)


def test_salted_join_takes_map_columns(spark):
    df = spark.createDataFrame([(1, "a", {"x": 1}), (1, "b", None), (2, "c", {})],
                               "user_id long, name string, days map<string,int>")
    tenants = spark.createDataFrame([(1, "t")], "user_id long, tenant string")
    got = attach_per_tenant(df, tenants, max_broadcast_rows=0)
    assert sorted((r.name, r.tenant) for r in got.collect()) == [("a", "t"), ("b", "t")]


def test_long_fields_survive_a_dump(spark, scratch_dir):
    text = "pipe | line\n back\\slash " * 5_000
    df = spark.createDataFrame([("a", "t", LANDED, "", "", text, "", None, LANDED, "u", 1, LANDED)],
                               MESSAGES_SCHEMA)
    files = snapshot.export_snapshot(df, scratch_dir)
    assert files == snapshot.manifest_parts(spark, scratch_dir)
    assert [r.subject for r in snapshot.read_snapshot(spark, files, MESSAGES_SCHEMA).collect()] == [text]


def test_profiles_keep_identities_without_an_address(spark):
    accounts = spark.createDataFrame([(1, "Ann")], "id long, real_name string")
    own = spark.createDataFrame([(1, None), (1, None), (1, "A@x"), (2, "b@x")],
                                "user_id long, email string")
    got = identity.owner_profiles(accounts, own).collect()
    assert sorted((r.email or "") for r in got) == ["", "A@x"]
    assert [tuple(r) for r in identity.owner_name_pairs(own, accounts).collect()] == [(1, "a@x", "Ann")]


def files_of(path):
    return {os.path.join(where, f) for where, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_purge_and_refresh_write_only_the_partitions_of_their_tenants(spark, scratch_dir):
    folder, path = data_dir("sf0.001"), os.path.join(scratch_dir, "directory")
    whole = Mailbox.from_folder(spark, folder).computed_directory
    derived.save_directory(whole, path)
    before = files_of(path)
    gone = spark.createDataFrame([(1,)], "user_id long")
    table_jobs.tenant_purge(spark, folder, gone, os.path.join(scratch_dir, "left"), path)
    after, left = files_of(path), rows_of_spark(derived.read_directory(spark, path))
    assert left == rows_of_spark(whole.where("user_id <> 1")) and left
    replaced = {os.path.dirname(f) for f in before - after}
    assert len(replaced) == 1 and {os.path.dirname(f) for f in after - before} == replaced
    assert not any("example" in str(r) for f in after - before for r in spark.read.parquet(f).where("user_id = 1").collect())
    derived.replace_tenants(path, gone, whole.where("user_id = 1"))
    assert rows_of_spark(derived.read_directory(spark, path)) == rows_of_spark(whole)


def test_statistics_are_new_after_a_rebuild(spark, scratch_dir):
    table_jobs.derived_rebuild(spark, data_dir("sf0.001"), out=scratch_dir, table="people")
    about = {r.col_name: r.data_type for r in spark.sql("DESCRIBE EXTENDED people").collect()}
    rows = spark.table("people").count()
    assert f"{rows} rows" in about["Statistics"]
    assert spark.table("people_emails").count() == derived.read_directory(spark, f"{scratch_dir}/directory").count()


def loads(spark, *rows):
    """Message and recipient rows from (tenant, message, subject, minutes after the first load)."""
    at = lambda minutes: LANDED + dt.timedelta(minutes=minutes)
    messages = [(m, None, None, None, None, s, None, None, None, "g1", u, at(t)) for u, m, s, t in rows]
    recipients = [(m, s, "b@example.com", "to", "g1", u, at(t)) for u, m, s, t in rows]
    return {"messages": spark.createDataFrame(messages, MESSAGES_SCHEMA),
            "recipients": spark.createDataFrame(recipients, RECIPIENTS_SCHEMA)}


def test_ingest_looks_only_into_files_of_its_tenants(spark):
    mail = spark.read.parquet(os.path.join(data_dir("sf0.001"), "messages.parquet"))
    found = possibly_loaded(mail, spark.createDataFrame([(3,), (3,), (2,)], "user_id long"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "In(user_id, [2,3])" in plan
    assert {r.user_id for r in found.collect()} == {2, 3}
    many = spark.range(5, 5 + 2 * LISTED_TENANTS).withColumnRenamed("id", "user_id")
    assert "GreaterThanOrEqual(user_id,5)" in possibly_loaded(mail, many)._jdf.queryExecution().executedPlan().toString()
