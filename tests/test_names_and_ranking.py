"""The name rule, tie-breaks, thresholds, and the distributed rank helpers."""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from correspond.functions.expressions import display_name, rewrite_last_first
from correspond.functions.joins import attach_per_tenant, join_checked
from correspond.functions.ranking import ordinal_ids, rank_desc
from correspond.operators import identity, reports


def test_last_first_rule(spark):
    names = ["Stone,Ada", "Stone, Ada B.", "McKay, Ada", "STONE, ADA", " Stone, Ada",
             "Stone, Ada\n", "Acme, Inc", "Stone, Ada B"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.r for r in df.select(rewrite_last_first(F.col("n")).alias("r")).collect()]
    assert got == ["Ada Stone", "Ada B. Stone", "McKay, Ada", "STONE, ADA", " Stone, Ada",
                   "Stone, Ada\n", "Inc Acme", "Ada B Stone"]


def test_display_name_falls_back_to_address(spark):
    df = spark.createDataFrame([(None, "A@x"), ("", "B@x"), ("Stone, Ada", "c@x")],
                               "n string, a string")
    got = [r.d for r in df.select(display_name(F.col("n"), F.col("a")).alias("d")).collect()]
    assert got == ["A@x", "B@x", "Ada Stone"]


def test_name_ties_pick_the_smaller_name(spark):
    pairs = spark.createDataFrame([(1, "a@x", "Zed", 2), (1, "a@x", "Amy", 2), (1, "a@x", "Bo", 1)],
                                  "user_id long, email_address string, correspondent_name string, "
                                  "message_count long")
    ranked = identity.rank_name_pairs(pairs).orderBy("rank").collect()
    assert [(r.correspondent_name, r.rank) for r in ranked] == [("Amy", 1), ("Zed", 2), ("Bo", 3)]


def test_top_k_threshold_and_ties(spark):
    t = dt.datetime(2015, 1, 1)
    events = []
    for i, sent in [(1, 5), (2, 6), (3, 6), (4, 9)]:
        events += [(1, i, f"P{i}", t, 1, 0)] * sent + [(1, i, f"P{i}", t, 0, 1)]
    events.append((1, 5, "P5", t, 1, 0))
    df = spark.createDataFrame(events, "user_id long, correspondent_id long, "
                                       "correspondent_name string, event_time timestamp, "
                                       "_sent int, _recv int").withColumn("dt", F.to_date("event_time"))
    top = reports.top_correspondents(df, "2014-01-01", k=2).collect()
    assert [(r.correspondent_name, r.messages_exchanged) for r in top] == [("P4", 10), ("P2", 7)]


def test_rank_desc_equals_rank(spark):
    rows = [(g, i, (i * 7919) % 13) for g in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "g long, i long, v long")
    ours = rank_desc(df, ["g"], "v", "r")
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    ref = df.withColumn("r", F.rank().over(w))
    assert sorted(ours.select("g", "i", "r").collect()) == sorted(ref.select("g", "i", "r").collect())


def test_ordinal_ids_span_partitions(spark):
    # One group far larger than a partition, plus small ones.
    rows = [(1, f"n{i:05d}") for i in range(3000)] + [(g, f"x{i}") for g in (2, 3) for i in range(5)]
    df = spark.createDataFrame(rows, "g long, name string")
    ours = ordinal_ids(df, ["g"], "name", "id", partitions=7)
    w = Window.partitionBy("g").orderBy("name")
    ref = df.withColumn("id", F.row_number().over(w).cast("long"))
    assert sorted(ours.collect()) == sorted(ref.collect())


def test_sample_is_seeded_and_bounded(spark):
    counts = spark.createDataFrame([(1, f"a{i}@x", f"N{i}", i) for i in range(20000)],
                                   "user_id long, email_address string, "
                                   "correspondent_name string, message_count long")
    first = identity.sample_name_counts(counts, 0.01, 100, seed=5).collect()
    again = identity.sample_name_counts(counts, 0.01, 100, seed=5).collect()
    other = identity.sample_name_counts(counts, 0.01, 100, seed=6).collect()
    assert sorted(first) == sorted(again) and sorted(first) != sorted(other)
    assert len(first) == 100 and len(set(first)) == 100
    small = identity.sample_name_counts(counts, 0.001, 100, seed=5).count()
    assert abs(small - 20) <= 4 * 20 ** 0.5 + 4


def test_salted_tenant_joins_equal_plain_joins(spark):
    """Beyond the broadcast limit the per-tenant join is salted; results must not change."""
    big = spark.createDataFrame([(t, i) for t in (1, 1, 1, 2, 3, None) for i in range(50)],
                                "user_id long, i long")
    per = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "user_id long, v string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = big.join(per, on="user_id", how=how)
        salted = attach_per_tenant(big, per, how=how, max_broadcast_rows=0, salts=7)
        assert salted.columns[:2] == ["user_id", "i"]
        want = collections.Counter(plain.collect())
        assert collections.Counter(salted.select(*plain.columns).collect()) == want
        checked = join_checked(big, per, on=["user_id"], how=how, max_broadcast_rows=0)
        assert collections.Counter(checked.select(*plain.columns).collect()) == want
