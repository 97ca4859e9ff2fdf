"""Peaks and best ranks equal those read off the dense daily series."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from correspond.operators import series

DAILY = ("user_id long, correspondent_id long, correspondent_name string, dt date, "
         "messages_exchanged long")
SPANS = "user_id long, min_date date, max_date date"


def from_dense_series(daily, spans, rank_from):
    """(90-day peak first) the peaks as plain aggregates of the dense series."""
    ranked = series.daily_rank_series(
        series.trailing_series(series.dense_daily_grid(daily, spans)), rank_from)
    rows = (ranked.groupBy("user_id", "correspondent_id")
            .agg(F.max("mx_trailing7"), F.max("mx_trailing30"), F.max("mx_trailing90"),
                 F.min("daily_rank")).collect())
    return {(r[0], r[1]): tuple(r)[2:5]
            + (1 + sum(o[0] == r[0] and o[4] > r[4] for o in rows), r[5]) for r in rows}


def peaks(daily, spans, rank_from):
    rows = series.historical_peaks(daily, spans, rank_from).collect()
    got = {(r.user_id, r.correspondent_id): (
        r.max_mx_trailing7, r.max_mx_trailing30, r.max_mx_trailing90, r.historical_rank,
        r.top_daily_rank) for r in rows}
    assert len(got) == len(rows)
    return got


def test_peaks_equal_the_dense_series(spark):
    rng = random.Random(5)
    start = dt.date(2005, 6, 1)
    rows = []
    for user, people, days in ((1, 30, 900), (2, 6, 100), (3, 12, 2000)):
        for person in range(people):
            for day in sorted(rng.sample(range(days), rng.choice([1, 2, 5, 40]))):
                rows.append((user, person, f"P{person}", start + dt.timedelta(day),
                             rng.choice([1, 1, 2, 9])))
    # Without a day, and outside the mailbox: counted as zero.
    rows += [(1, 500, "P500", None, 4), (1, 501, "P501", dt.date(1999, 1, 1), 4)]
    daily = spark.createDataFrame(rows, DAILY)
    # The second mailbox ends before the first ranked day, the fourth has no mail.
    spans = spark.createDataFrame([(1, start, start + dt.timedelta(899)),
                                   (2, start, start + dt.timedelta(99)),
                                   (3, start, start + dt.timedelta(1999)),
                                   (4, start, start), (5, None, None)], SPANS)
    got = peaks(daily, spans, "2006-01-01")
    assert got == from_dense_series(daily, spans, "2006-01-01")
    assert {best for (user, _), (*_, best) in got.items() if user == 2} == {None}
    assert got[1, 500][:3] == got[1, 501][:3] == (0, 0, 0)


def test_best_rank_of_a_quiet_person(spark):
    """Someone idle ranks behind everyone above zero, and first when nobody is."""
    day = dt.date(2010, 1, 1)
    daily = spark.createDataFrame(
        [(1, 1, "A", day, 5), (1, 2, "B", day, 3), (1, 3, "C", None, 1)], DAILY)
    best = {}
    for length in (90, 91):
        spans = spark.createDataFrame([(1, day, day + dt.timedelta(length - 1))], SPANS)
        best[length] = {person: row[-1] for (_, person), row in
                        peaks(daily, spans, "2006-01-01").items()}
    assert best == {90: {1: 1, 2: 2, 3: 3}, 91: {1: 1, 2: 1, 3: 1}}


def test_no_mail(spark):
    assert peaks(spark.createDataFrame([], DAILY), spark.createDataFrame([], SPANS),
                 "2006-01-01") == {}


def test_idle_people_are_not_dealt_into_every_block(spark, monkeypatch):
    """Only people with mail in reach are compared, beside one row for all the idle ones."""
    ranks = series._daily_ranks

    def checked(sums):
        assert (sums.max(axis=1) == 0).sum() <= 1
        return ranks(sums)

    monkeypatch.setattr(series, "BLOCK_CELLS", 2000)
    monkeypatch.setattr(series, "_daily_ranks", checked)
    start = dt.date(2006, 1, 1)
    daily = spark.createDataFrame(
        [(1, person, f"P{person}", start + dt.timedelta(100 * person), 1) for person in range(20)], DAILY)
    spans = spark.createDataFrame([(1, start, start + dt.timedelta(1999))], SPANS)
    assert {row[:3] + row[4:] for row in peaks(daily, spans, "2006-01-01").values()} == {(1, 1, 1, 1)}
    assert series.mailbox_rank_series(daily, spans).count() == 20 * 2000
