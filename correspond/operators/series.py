"""Daily series, trailing sums, daily ranks and peaks.

The calendar covers 1970-01-01 to 2039-12-31.  Weeks run Sunday to Saturday
and are numbered from the epoch (``own``), so a week that spans New Year falls
in two (year, own) buckets.

The dense grid (every correspondent on every mailbox day) is far larger than the
mail it comes from, so it is never shuffled or sorted.  Spark deals out *parts*
instead: some people of one tenant with their days of mail, made dense where they
lie.  Daily ranks need everybody of the tenant, so they are found in *blocks* of
days that hold only the people with mail in reach; the idle share one rank.
Trailing sums are running sums minus the running sum ``n`` days earlier, which is
exact on integers.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from correspond.functions.joins import attach_per_tenant
from correspond.functions.persist import materialize
from correspond.functions.ranking import rank_desc

# The functions on blocks travel with the job, so the workers need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALENDAR_START = "1970-01-01"
CALENDAR_END = "2039-12-31"
CALENDAR_COLUMNS = ["dt", "year", "quarter", "month", "week", "day", "dow", "doy", "odn", "own"]
TRAILING_WINDOWS = (7, 30, 90, 365)
PEAK_WINDOWS = (7, 30, 90)
RANKED_WINDOW = 90
# People times days of a part or block and of a task. A block has at least SHORTEST_BLOCK days.
BLOCK_CELLS = 250_000
TASK_CELLS = 2_000_000
SHORTEST_BLOCK = 30

PERSON = ["user_id", "correspondent_id"]
GRID_SCHEMA = ("user_id long, correspondent_id long, correspondent_name string, dt date, "
               "messages_exchanged long")
TRAILING_SCHEMA = (GRID_SCHEMA + ", mx_average7 double, "
                   + ", ".join(f"mx_trailing{n} long" for n in TRAILING_WINDOWS))


def epoch_week(dt: Column) -> Column:
    """Ordinal Sunday-to-Saturday week counted from the epoch (1970-01-01 is week 1)."""
    return (F.floor((F.unix_date(dt) + 4) / 7) + 1).cast("int")


def calendar_columns(dt: Column) -> list[Column]:
    return [
        dt.alias("dt"),
        F.year(dt).alias("year"),
        F.quarter(dt).alias("quarter"),
        F.month(dt).alias("month"),
        F.weekofyear(dt).alias("week"),
        F.dayofmonth(dt).alias("day"),
        (F.dayofweek(dt) - 1).alias("dow"),
        F.dayofyear(dt).alias("doy"),
        (F.unix_date(dt) + 1).alias("odn"),
        epoch_week(dt).alias("own"),
    ]


def calendar_days(spark) -> DataFrame:
    """One row per day of the calendar range with its parts."""
    start = F.to_date(F.lit(CALENDAR_START))
    days = spark.range(0, 25567).select(F.date_add(start, F.col("id").cast("int")).alias("dt"))
    return days.select(*calendar_columns(F.col("dt")))


def _clipped_range(lo: Column, hi: Column) -> tuple[Column, Column]:
    return (F.greatest(lo, F.to_date(F.lit(CALENDAR_START))),
            F.least(hi, F.to_date(F.lit(CALENDAR_END))))


def mailbox_calendar(date_range: DataFrame) -> DataFrame:
    """Calendar days between each tenant's first and last mailbox day."""
    lo, hi = _clipped_range(F.col("min_date"), F.col("max_date"))
    spans = (date_range.select("user_id", lo.alias("lo"), hi.alias("hi"))
             .where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))))
    days = spans.select("user_id", F.explode(F.sequence("lo", "hi")).alias("dt"))
    return days.select("user_id", *calendar_columns(F.col("dt")))


def _correspondents(daily: DataFrame, date_range: DataFrame,
                    people: DataFrame | None = None) -> DataFrame:
    """Each correspondent with their days of mail between the mailbox's ends, ``lo`` and ``hi``.

    Days are numbers from the epoch.  ``step`` and ``parts`` say how the tenant's
    mail and people are dealt out.  Only ``people`` are marked as ``reported``, or
    all if none are given.
    """
    lo, hi = _clipped_range(F.col("min_date"), F.col("max_date"))
    spans = materialize(
        date_range.select("user_id", F.unix_date(lo).alias("lo"), F.unix_date(hi).alias("hi"))
        .where(F.col("lo") <= F.col("hi")))
    per = (daily.groupBy(*PERSON)
           .agg(F.max("correspondent_name").alias("correspondent_name"),
                F.collect_list(F.when(F.col("dt").isNotNull(), F.struct(
                    F.unix_date("dt").alias("day"),
                    F.col("messages_exchanged").cast("long").alias("messages")))).alias("days")))
    if people is None:
        per = per.withColumn("reported", F.lit(True))
    else:
        chosen = people.select(*PERSON, F.lit(True).alias("reported")).distinct()
        per = per.join(chosen, on=PERSON, how="left").withColumn(
            "reported", F.coalesce("reported", F.lit(False)))
    per = materialize(attach_per_tenant(per, spans).withColumn(
        "days", F.filter("days", lambda d: d["day"].between(F.col("lo"), F.col("hi")))))
    cells = F.count_if("reported") * F.max(F.col("hi") - F.col("lo") + 1)
    sizes = materialize(per.groupBy("user_id").agg(
        F.greatest(F.lit(SHORTEST_BLOCK), F.floor(F.lit(BLOCK_CELLS) / F.count("*"))).cast("int").alias("step"),
        F.greatest(F.lit(1), F.ceil(cells / BLOCK_CELLS)).cast("int").alias("parts")))
    return attach_per_tenant(per, sizes)


def _part_tasks(correspondents: DataFrame) -> int:
    parts = correspondents.groupBy("user_id").agg(F.max("parts").alias("parts")).agg(F.sum("parts")).first()[0] or 0
    return max(correspondents.sparkSession.sparkContext.defaultParallelism,
               -(-parts * BLOCK_CELLS // TASK_CELLS))


def _in_parts(correspondents: DataFrame, tasks: int) -> DataFrame:
    """The reported people in parts of a tenant, small enough to be made dense at once."""
    return (correspondents.where("reported")
            .select(*PERSON, "correspondent_name", "lo", "hi", "days",
                    F.pmod("correspondent_id", "parts").alias("part"))
            .repartition(tasks, "user_id", "part"))


def _by_part(correspondents: DataFrame, make: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    parts = _in_parts(correspondents, _part_tasks(correspondents))
    return parts.groupBy("user_id", "part").applyInArrow(make, schema)


def _by_block(correspondents: DataFrame, make: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``make`` to each block: a tenant's mail of the days ``first`` to ``last``.

    The mail of the ranked window before them is there too.  Whoever has none
    isn't in the block; one row without a correspondent stands for all of them.
    """
    tenant = ["user_id", "lo", "hi", "step", "parts"]

    def block(day: Column) -> Column:
        return F.floor((day - F.col("lo")) / F.col("step")).cast("int")

    reach = F.least(F.col("hi"), F.col("day") + RANKED_WINDOW - 1)
    mail = (correspondents.select(*tenant, "correspondent_id", "reported", F.inline("days"))
            .select("*", F.explode(F.sequence(block(F.col("day")), block(reach))).alias("block")))
    nobody = (correspondents.select(*tenant).distinct()
              .select(*tenant, F.lit(None).cast("long").alias("correspondent_id"), F.lit(True).alias("reported"),
                      F.explode(F.sequence(F.lit(0), block(F.col("hi")))).alias("block"))
              .withColumns({"day": F.col("lo") + F.col("block") * F.col("step"), "messages": F.lit(0).cast("long")}))
    first = F.col("lo") + F.col("block") * F.col("step")
    return (mail.unionByName(nobody)
            .select(*PERSON, "reported", "lo", "hi", "parts", "day", "messages", first.alias("first"),
                    F.least("hi", first + F.col("step") - 1).alias("last"))
            .groupBy("user_id", "first").applyInArrow(make, schema))


def _ends(table: pa.Table, first: str, last: str) -> tuple[int, int]:
    return table[first][0].as_py(), table[last][0].as_py()


def _numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy() if isinstance(column, pa.ChunkedArray) else column.to_numpy(zero_copy_only=False)


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The row of each list element, and the elements."""
    return np.repeat(np.arange(len(lists)), _numbers(pc.list_value_length(lists))), lists.flatten()


def _messages_by_day(people: pa.Table, first: int, last: int) -> np.ndarray:
    """Messages of each person (row) on each day."""
    person, mail = _flat(people["days"].combine_chunks())
    counts = np.zeros((len(people), last - first + 1), dtype=np.int64)
    np.add.at(counts, (person, _numbers(pc.struct_field(mail, "day")) - first),
              _numbers(pc.struct_field(mail, "messages")))
    return counts


def _block_sums(mail: pa.Table, windows: tuple[int, ...]) -> tuple[pa.Table, dict[int, np.ndarray]]:
    """The people of a block, and their sums over the last n days for each of its days, by n."""
    first, last = _ends(mail, "first", "last")
    before = RANKED_WINDOW - 1
    found = mail["correspondent_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    person = _numbers(found.indices)
    messages = np.zeros((len(found.dictionary), last - first + 1 + before), dtype=np.int64)
    np.add.at(messages, (person, _numbers(mail["day"]) - first + before), _numbers(mail["messages"]))
    people = mail.take(pa.array(np.unique(person, return_index=True)[1]))
    return people, _trailing_sums(messages, before, windows)


def _trailing_sums(messages: np.ndarray, before: int, windows: tuple[int, ...]) -> dict[int, np.ndarray]:
    """Sums over the last n days for each of the block's days, by n."""
    total = np.zeros((messages.shape[0], messages.shape[1] + 1), dtype=np.int64)
    np.cumsum(messages, axis=1, out=total[:, 1:])
    end = total.shape[1]
    return {n: total[:, before + 1:] - total[:, before + 1 - n:end - n] for n in windows}


def _daily_ranks(sums: np.ndarray) -> np.ndarray:
    """1 + the number of people (rows) with a larger sum on the same day (column)."""
    busy = sums > 0
    above_zero = busy.sum(axis=0)
    ranks = np.broadcast_to(above_zero + 1, sums.shape).astype(np.int32)
    # Largest sums first within each day; equal ones share the first place among them.
    largest = sums.max(initial=0)
    keys = (np.arange(sums.shape[1]) * (largest + 1) + (largest - sums))[busy]
    day = np.broadcast_to(np.arange(sums.shape[1]), sums.shape)[busy]
    earlier_days = np.cumsum(above_zero) - above_zero
    ranks[busy] = np.searchsorted(np.sort(keys), keys) - earlier_days[day] + 1
    return ranks


def _day_rows(people: pa.Table, columns: dict[str, np.ndarray | pa.Array],
              first: int, last: int) -> pa.Table:
    """One row for each person and each day from ``first`` to ``last``."""
    length = last - first + 1
    person = pa.array(np.repeat(np.arange(len(people)), length))
    rows = {name: people[name].combine_chunks().take(person) for name in [*PERSON, "correspondent_name"]}
    rows["dt"] = pa.array(np.tile(np.arange(first, last + 1, dtype=np.int32), len(people))).view(pa.date32())
    return pa.table(rows | {name: value if isinstance(value, pa.Array) else pa.array(value.ravel())
                            for name, value in columns.items()})


def _trailing_columns(people: pa.Table, first: int, last: int) -> dict[str, np.ndarray]:
    messages = _messages_by_day(people, first, last)
    before = max(TRAILING_WINDOWS) - 1
    sums = _trailing_sums(np.pad(messages, ((0, 0), (before, 0))), before, TRAILING_WINDOWS)
    present = np.minimum(np.arange(1, last - first + 2), 7)
    return {"messages_exchanged": messages, "mx_average7": sums[7] / present,
            **{f"mx_trailing{n}": sums[n] for n in TRAILING_WINDOWS}}


def dense_daily_grid(daily: DataFrame, date_range: DataFrame) -> DataFrame:
    """Every correspondent with any activity on every mailbox day, zero-filled."""
    def grid(people: pa.Table) -> pa.Table:
        days = _ends(people, "lo", "hi")
        return _day_rows(people, {"messages_exchanged": _messages_by_day(people, *days)}, *days)

    return _by_part(_correspondents(daily, date_range), grid, GRID_SCHEMA)


def mailbox_trailing_series(daily: DataFrame, date_range: DataFrame) -> DataFrame:
    """``trailing_series`` of the dense grid, made from the days with mail."""
    def trailing(people: pa.Table) -> pa.Table:
        days = _ends(people, "lo", "hi")
        return _day_rows(people, _trailing_columns(people, *days), *days)

    return _by_part(_correspondents(daily, date_range), trailing, TRAILING_SCHEMA)


def mailbox_rank_series(daily: DataFrame, date_range: DataFrame, rank_from: str = "2006-01-01",
                        people: DataFrame | None = None) -> DataFrame:
    """``daily_rank_series`` of the dense grid, made from the days with mail.

    With ``people``, only their rows are returned; they are ranked among all.
    """
    ranked_from = (date.fromisoformat(rank_from) - date(1970, 1, 1)).days

    def ranks(mail: pa.Table) -> pa.Table:
        found, sums = _block_sums(mail, (RANKED_WINDOW,))
        places = _daily_ranks(sums[RANKED_WINDOW])[_numbers(found["reported"])]
        found = found.filter(found["reported"])
        ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * places.shape[1])
        return found.select([*PERSON, "lo", "hi", "parts", "first"]).append_column(
            "ranks", pa.ListArray.from_arrays(ends, pa.array(places.ravel())))

    def ranked(key: tuple, shown: pa.Table, ranks: pa.Table) -> pa.Table:
        first, last = days = _ends(ranks, "lo", "hi")
        row, rank = _flat(ranks["ranks"].combine_chunks())
        lengths = _numbers(pc.list_value_length(ranks["ranks"]))
        day = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + _numbers(ranks["first"])[row] - first
        rank, idle = _numbers(rank), _numbers(pc.is_null(ranks["correspondent_id"]))[row]
        places = np.empty((len(shown), last - first + 1), dtype=np.int32)
        places[:, day[idle]] = rank[idle]
        person = _numbers(pc.fill_null(pc.index_in(
            ranks["correspondent_id"], shown["correspondent_id"].combine_chunks()), -1))[row]
        places[person[~idle], day[~idle]] = rank[~idle]
        unranked = np.broadcast_to(np.arange(first, last + 1) < ranked_from, places.shape)
        columns = _trailing_columns(shown, *days)
        columns["daily_rank"] = pa.array(places.ravel(), mask=unranked.ravel())
        return _day_rows(shown, columns, *days)

    everyone = _correspondents(daily, date_range, people)
    tasks = _part_tasks(everyone)
    own_part = F.array(F.pmod("correspondent_id", "parts"))
    all_parts = F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)
    places = (_by_block(everyone, ranks, "user_id long, correspondent_id long, lo int, hi int, parts int, "
                                         "first int, ranks array<int>")
              .select("*", F.explode(F.when(F.col("correspondent_id").isNull(), all_parts)
                                     .otherwise(own_part)).alias("part"))
              .repartition(tasks, "user_id", "part"))
    return (_in_parts(everyone, tasks).groupBy("user_id", "part")
            .cogroup(places.groupBy("user_id", "part"))
            .applyInArrow(ranked, TRAILING_SCHEMA + ", daily_rank int"))


def trailing_series(grid: DataFrame) -> DataFrame:
    """7-day mean and 7/30/90/365-day trailing sums per correspondent and day.

    For any dense grid at hand; ``mailbox_trailing_series`` gives the same rows
    for whole mailboxes without sorting the grid.
    """
    w = Window.partitionBy("user_id", "correspondent_id").orderBy("dt")
    running = F.sum("messages_exchanged").over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = (grid.withColumn("_cum", running)
               .withColumn("_pos", F.row_number().over(w)))
    for n in TRAILING_WINDOWS:
        out = out.withColumn(
            f"mx_trailing{n}",
            (F.col("_cum") - F.coalesce(F.lag("_cum", n).over(w), F.lit(0))).cast("long"))
    out = out.withColumn(
        "mx_average7", F.col("mx_trailing7").cast("double") / F.least(F.col("_pos"), F.lit(7)))
    return out.select("user_id", "correspondent_id", "correspondent_name", "dt",
                      "messages_exchanged", "mx_average7", "mx_trailing7", "mx_trailing30",
                      "mx_trailing90", "mx_trailing365")


def daily_rank_series(trailing: DataFrame, rank_from: str = "2006-01-01") -> DataFrame:
    """Rank correspondents each day by 90-day sum; NULL before ``rank_from``.

    Everyone on the grid is ranked, zero sums included, so on an idle day all
    rank 1.  For any series at hand; ``mailbox_rank_series`` gives the same rows
    for whole mailboxes without shuffling the grid.
    """
    ranked = rank_desc(trailing, ["user_id", "dt"], "mx_trailing90", "_daily_rank")
    return ranked.withColumn(
        "daily_rank",
        F.when(F.col("dt") >= F.to_date(F.lit(rank_from)), F.col("_daily_rank")).cast("int")
    ).select("user_id", "correspondent_id", "correspondent_name", "dt", "messages_exchanged",
             "mx_average7", "mx_trailing7", "mx_trailing30", "mx_trailing90",
             "mx_trailing365", "daily_rank")


def historical_peaks(daily: DataFrame, date_range: DataFrame,
                     rank_from: str = "2006-01-01") -> DataFrame:
    """Peak trailing sums, rank by the 90-day peak and the best daily rank.

    Only days within reach of someone's mail are looked at, so the work grows with
    the mail and not with the dense series.  On other days a person has sums of
    zero and the rank of everybody who is idle.  ``top_daily_rank`` is NULL where
    the mailbox has no day from ``rank_from`` on.
    """
    ranked_from = (date.fromisoformat(rank_from) - date(1970, 1, 1)).days

    def peaks(mail: pa.Table) -> pa.Table:
        people, sums = _block_sums(mail, PEAK_WINDOWS)
        ranks = _daily_ranks(sums[RANKED_WINDOW])[:, max(0, ranked_from - mail["first"][0].as_py()):]
        best = pa.array(ranks.min(axis=1)) if ranks.shape[1] else pa.nulls(len(people), pa.int32())
        return pa.table({name: people[name] for name in PERSON}
                        | {f"mx_trailing{n}": sums[n].max(axis=1) for n in PEAK_WINDOWS}
                        | {"daily_rank": best})

    everyone = _correspondents(daily, date_range)
    by_block = materialize(_by_block(
        everyone, peaks, "user_id long, correspondent_id long, "
        + ", ".join(f"mx_trailing{n} long" for n in PEAK_WINDOWS) + ", daily_rank int"))
    idle = by_block.where("correspondent_id is null").groupBy("user_id").agg(F.min("daily_rank").alias("idle_rank"))
    per = (everyone.select(*PERSON, "correspondent_name", *[F.lit(0).cast("long").alias(f"mx_trailing{n}") for n in PEAK_WINDOWS])
           .unionByName(by_block.where("correspondent_id is not null"), allowMissingColumns=True)
           .groupBy(*PERSON).agg(
               F.max("correspondent_name").alias("correspondent_name"),
               *[F.max(f"mx_trailing{n}").alias(f"max_mx_trailing{n}") for n in PEAK_WINDOWS],
               F.min("daily_rank").alias("top_daily_rank")))
    per = materialize(attach_per_tenant(per, idle).withColumn("top_daily_rank", F.least("top_daily_rank", "idle_rank")))
    ranked = rank_desc(per, ["user_id"], "max_mx_trailing90", "historical_rank")
    return ranked.select("user_id", "correspondent_id", "correspondent_name",
                         "max_mx_trailing7", "max_mx_trailing30", "max_mx_trailing90",
                         "historical_rank", "top_daily_rank")


def series_by_correspondent(series: DataFrame) -> DataFrame:
    """Each correspondent's (dt, 7-day sum) points as one date-ordered array.

    Days of one correspondent that follow each other are packed where they lie, so
    that few rows are grouped, each with plain lists of days and sums.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_numbers(batch[name].dictionary_encode(null_encoding="encode").indices)
                    for name in ("user_id", "correspondent_name")]
            first = np.flatnonzero(np.append(len(batch) > 0, np.any([k[1:] != k[:-1] for k in keys], axis=0)))
            ends = pa.array(np.append(first, len(batch)), pa.int32())
            yield pa.record_batch({name: batch[name].take(pa.array(first)) for name in ("user_id", "correspondent_name")}
                                  | {name: pa.ListArray.from_arrays(ends, batch[name]) for name in ("dt", "mx_trailing7")})

    runs = series.select("user_id", "correspondent_name", "dt", F.col("mx_trailing7").cast("long")).mapInArrow(
        packed, "user_id long, correspondent_name string, dt array<date>, mx_trailing7 array<long>")
    points = F.transform(F.collect_list(F.struct("dt", "mx_trailing7")), lambda run: F.zip_with(
        run["dt"], run["mx_trailing7"], lambda dt, total: F.struct(dt.alias("dt"), total.alias("mx_trailing7"))))
    return runs.groupBy("user_id", "correspondent_name").agg(F.sort_array(F.flatten(points)).alias("points"))
