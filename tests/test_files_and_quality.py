"""Round trips of the file formats, stores, streams and the quality checks.

Row values with pipes, quotes, newlines and a final backslash are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from golden import write_golden
from correspond.operators import quality
from correspond.plans import derived
from correspond.plans.mailbox import Mailbox
from correspond.sources import exports, snapshot
from correspond.sources.tables import MESSAGES_SCHEMA

T0 = dt.datetime(2015, 1, 2, 3, 4, 5)


def odd_messages(spark):
    rows = [
        ("a1", "t|1", T0, "Ann\\", "a@b|c", "line1\nline2|x\\", None, None, T0, "u", 1, T0),
        ("a2", "t2", None, "", "x@example.com", 'say "hi", ok', None, 7, None, "u", 1, T0),
        ("a2", "t2", None, "", "x@example.com", 'say "hi", ok', None, 7, None, "u", 1, T0),
        ("a3", None, T0, "Zoë, Ünal", None, "\r\nend\\", None, None, T0, "u", 2, T0),
    ]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def test_snapshot_round_trip(spark, scratch_dir):
    df = odd_messages(spark)
    files = snapshot.export_snapshot(df, os.path.join(scratch_dir, "dump"))
    back = snapshot.read_snapshot(spark, files, MESSAGES_SCHEMA)
    # Text comes back exactly, NULL text as ''.
    expected = df.drop("size_estimate").na.fill("", ["thread_id", "from_email_address",
                                                     "snippet"])
    assert quality.result_compare(expected, back).count() == 0
    restored = snapshot.restore_snapshot(spark, os.path.join(scratch_dir, "dump"),
                                         MESSAGES_SCHEMA, os.path.join(scratch_dir, "target"))
    assert restored.count() == 4
    assert spark.read.parquet(os.path.join(scratch_dir, "target")).count() == 4
    assert restored.where("message_id = 'a2'").first().size_estimate == 7


def test_dumped_records_are_split_at_unescaped_marks_only(spark, scratch_dir):
    # Made up for the test: escapes in a row, empty and short records, and a lone backslash at the end.
    texts = {"one": "a\\\\|b\\|c\\\n\\\\\\|d|\n\n|\nshort\n||last", "two": "x|y\n" + "z" * 50_000 + "|\\\\\nlost|end\\"}
    for name, text in texts.items():
        Path(scratch_dir, name).write_text(text)
    found = {name: [r.fields for r in snapshot.read_records(spark, [os.path.join(scratch_dir, name)]).collect()] for name in texts}
    assert found["one"] == [["a\\", "b|c\n\\|d", ""], ["", ""], ["short"], ["", "", "last"]]
    assert found["two"] == [["x", "y"], ["z" * 50_000, "\\"]]


def test_restored_rows_are_those_appended_and_parsed_once(spark, scratch_dir):
    df, dump, target = odd_messages(spark), os.path.join(scratch_dir, "dump"), os.path.join(scratch_dir, "target")
    snapshot.export_snapshot(df, dump)
    first = snapshot.restore_snapshot(spark, dump, MESSAGES_SCHEMA, target)
    again = snapshot.restore_snapshot(spark, dump, MESSAGES_SCHEMA, target)
    expected = df.replace("", None)
    for restored in (first, again):
        assert restored.schema == MESSAGES_SCHEMA
        assert quality.result_compare(expected, restored).count() == 0
        assert "regexp" not in restored._jdf.queryExecution().executedPlan().toString()
    assert spark.read.parquet(target).count() == 2 * df.count()
    snapshot.export_snapshot(df.limit(0), os.path.join(scratch_dir, "empty"))
    assert snapshot.restore_snapshot(spark, os.path.join(scratch_dir, "empty"), MESSAGES_SCHEMA, target).count() == 0


def test_snapshot_reader_tolerates_bad_timestamps(spark, scratch_dir):
    path = os.path.join(scratch_dir, "part.txt")
    with open(path, "w") as f:
        f.write("m|t|2015-13-45 00:00:00|n|a|s||x|||1|2015-01-01 00:00:00.5\n")
    r = snapshot.read_snapshot(spark, [path], MESSAGES_SCHEMA).first()
    assert r.received is None and r.date is None
    assert r.created_at == dt.datetime(2015, 1, 1, 0, 0, 0, 500000)


def test_result_json_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, dt.date(2015, 1, 1), 3), (2, None, 4)],
                               "user_id long, dt date, n long")
    exports.export_result_json(df, scratch_dir)
    back = exports.read_result_json(spark, scratch_dir)
    assert back.schema == df.schema
    assert quality.result_compare(df, back).count() == 0


def test_directory_is_replaced_as_a_whole(spark, scratch_dir, tmp_path):
    mb = Mailbox.from_folder(spark, write_golden(spark, str(tmp_path / "tables")))
    path = os.path.join(scratch_dir, "directory")
    for _ in range(2):
        derived.save_directory(mb.computed_directory, path)
        assert quality.result_compare(mb.computed_directory, derived.read_directory(spark, path)).count() == 0


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, "A@example.com"), (1, "b@example.com"), (2, "A@example.com"),
                                (2, "a@example.com"), (3, None)], "user_id long, email string")
    lc = {r.user_id: r for r in quality.lower_case_check(df, "email").collect()}
    assert (lc[1].ok, lc[1].not_lower) == (True, 1)
    assert (lc[2].ok, lc[2].not_lower) == (False, 1)
    keys = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a long, b string")
    pk = quality.primary_key_check(keys, ["a", "b"], "t").first()
    assert (pk.rows, pk.distinct_keys, pk.ok) == (3, 2, False)
    assert quality.duplicate_rows(keys, ["a", "b"]).count() == 0
    dup = spark.createDataFrame([(1, "x", 1), (1, "x", 2), (2, "y", 3)], "a long, b string, c long")
    assert sorted(r.c for r in quality.duplicate_rows(dup, ["a", "b"]).collect()) == [1, 2]


def test_result_compare_counts_copies(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x long")
    b = spark.createDataFrame([(1,), (3,), (None,)], "x long")
    got = sorted((r.side, r.x) for r in quality.result_compare(a, b).collect())
    assert got == [("a_only", 1), ("a_only", 2), ("b_only", 3)]


@pytest.mark.parametrize("n", [1, 3])
def test_clustered_tables_keep_rows(spark, scratch_dir, n):
    df = odd_messages(spark)
    rec = spark.createDataFrame([("a1", "", "b@example.com", "to", "u", 1, T0)],
                                "message_id string, recipient_real_name string, "
                                "recipient_email_address string, recipient_type string, "
                                "uid string, user_id long, created_at timestamp")
    m_name, r_name = exports.write_clustered_facts(df, rec, scratch_dir, buckets=n)
    assert quality.result_compare(df, spark.table(m_name).select(*df.columns)).count() == 0
    assert spark.table(r_name).count() == 1


def test_comparison_needs_one_shuffle(spark):
    a = spark.range(5)
    plan = quality.result_compare(a, spark.range(3))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
