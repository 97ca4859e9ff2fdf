"""Ranks and ordinal numbers that never put a whole tenant in one task.

A window partitioned by tenant alone sends every row of the tenant to one
task; the largest tenant may hold a large share of all data.  These helpers
compute the same numbers from small per-group summaries instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from correspond.functions.persist import materialize

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def rank_desc(df: DataFrame, group_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = 1 + number of rows in the group with a strictly larger value.

    This is SQL ``rank()`` over ``value_col`` descending.  It is computed from
    the histogram of values per group (one row per distinct value, a map-side
    combined aggregate), whose running count is a small window; the histogram
    is joined back on (group, value).  No group of input rows is gathered in
    one task.  ``value_col`` must not be NULL.
    """
    hist = (df.groupBy(*group_cols, value_col)
              .agg(F.count(F.lit(1)).alias("_rank_n")))
    above = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn(
        out_col, (F.coalesce(F.sum("_rank_n").over(above), F.lit(0)) + 1).cast("int")
    ).drop("_rank_n")
    return df.join(hist, on=[*group_cols, value_col], how="inner")


def ordinal_ids(df: DataFrame, group_cols: list[str], order_col: str | list[str], out_col: str,
                partitions: int | None = None) -> DataFrame:
    """Number rows 1..n within each group in ascending ``order_col`` order.

    Rows must be distinct on (group, order columns).  The rows are range
    partitioned and sorted on (group, order); each row's position inside its
    partition comes from ``monotonically_increasing_id``.  A small table of
    (partition, group) counts gives each group's offset in earlier partitions,
    so a group larger than one partition is numbered across many tasks.

    The placed rows are stored once: the counts and the positions must come
    from the same partition boundaries, which two separate shuffles of the
    same rows don't promise.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    keys = [*group_cols, *order_cols]
    placed = (df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
                .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
                .withColumn("_oid", F.monotonically_increasing_id()))
    placed = (placed
              .withColumn("_opart", F.shiftright(F.col("_oid"), _POSITION_BITS))
              .withColumn("_opos", F.col("_oid").bitwiseAND(F.lit(_POSITION_MASK)))
              .drop("_oid"))
    placed = materialize(placed)
    counts = placed.groupBy("_opart", *group_cols).agg(
        F.min("_opos").alias("_ofirst"), F.count(F.lit(1)).alias("_on"))
    before = Window.partitionBy(*group_cols).orderBy("_opart") \
        .rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_ooffset", F.coalesce(F.sum("_on").over(before), F.lit(0)))
    joined = placed.join(counts.drop("_on"), on=["_opart", *group_cols], how="inner")
    return (joined
            .withColumn(out_col, (F.col("_ooffset") + F.col("_opos") - F.col("_ofirst") + 1)
                        .cast("long"))
            .drop("_opart", "_opos", "_ofirst", "_ooffset"))
