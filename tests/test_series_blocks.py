"""The series made block by block equal the plain windows over the dense grid."""

from __future__ import annotations

import datetime as dt
import random

from conftest import rows_of_spark
from correspond.operators import series

DAILY = ("user_id long, correspondent_id long, correspondent_name string, dt date, "
         "messages_exchanged long")
SPANS = "user_id long, min_date date, max_date date"
START = dt.date(2005, 6, 1)


def mailboxes(spark):
    """Invented mail of three tenants, some of it without a day or outside the mailbox."""
    rng = random.Random(7)
    lengths = {1: 900, 2: 100, 3: 1500}
    rows = [(user, person, f"P{person}", START + dt.timedelta(day), rng.choice([1, 1, 2, 9]))
            for user, length in lengths.items() for person in range(12)
            for day in rng.sample(range(length), rng.choice([1, 5, 40]))]
    rows += [(1, 500, "P500", None, 4), (1, 501, "P501", START - dt.timedelta(20), 4)]
    spans = [(user, START, START + dt.timedelta(length - 1)) for user, length in lengths.items()]
    return spark.createDataFrame(rows, DAILY), spark.createDataFrame([*spans, (4, None, None)], SPANS)


def test_blocks_equal_the_plain_series(spark, monkeypatch):
    monkeypatch.setattr(series, "BLOCK_CELLS", 2000)  # several blocks a tenant
    daily, spans = mailboxes(spark)
    grid = series.dense_daily_grid(daily, spans)
    assert grid.count() == 14 * 900 + 12 * 100 + 12 * 1500
    trailing = series.trailing_series(grid)
    assert rows_of_spark(series.mailbox_trailing_series(daily, spans)) == rows_of_spark(trailing)
    ranked = series.daily_rank_series(trailing)
    assert rows_of_spark(series.mailbox_rank_series(daily, spans)) == rows_of_spark(ranked)
    some = daily.where("user_id = 3 and correspondent_id < 2").select("user_id", "correspondent_id")
    assert (rows_of_spark(series.mailbox_rank_series(daily, spans, people=some))
            == rows_of_spark(ranked.where("user_id = 3 and correspondent_id < 2")))


def test_the_grid_is_dealt_to_many_tasks(spark):
    daily, spans = mailboxes(spark)
    for made in (series.dense_daily_grid(daily, spans), series.mailbox_trailing_series(daily, spans),
                 series.mailbox_rank_series(daily, spans)):
        assert made.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_points_are_packed_before_they_are_grouped(spark):
    days = [(user, name, START + dt.timedelta(day), total) for user, name in ((1, "A"), (1, None), (2, "A"))
            for day, total in ((3, 4), (1, None), (2, 9), (2, 9))]
    random.Random(3).shuffle(days)
    table = spark.createDataFrame(days, "user_id long, correspondent_name string, dt date, mx_trailing7 long")
    packed = series.series_by_correspondent(table)
    expected = [(START + dt.timedelta(day), total) for day, total in ((1, None), (2, 9), (2, 9), (3, 4))]
    assert {(r.user_id, r.correspondent_name): [tuple(p) for p in r.points] for r in packed.collect()} == {
        (1, "A"): expected, (1, None): expected, (2, "A"): expected}
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("MapInArrow") > plan.rindex("Exchange")  # below the shuffle
