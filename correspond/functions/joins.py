"""Joining per-tenant values onto large tables without tenant-sized tasks.

An equi-join on ``user_id`` alone hashes every row of a tenant to one task.
When the per-tenant side is small (one row per tenant), ``attach_per_tenant``
counts it and broadcasts it only below a row limit; beyond the limit it
replicates each tenant's row over ``salts`` buckets and spreads the large
side's rows over the same buckets, so a large tenant is joined by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000


def attach_per_tenant(df: DataFrame, per_tenant: DataFrame, key: str = "user_id",
                      how: str = "inner", max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                      salts: int = 64) -> DataFrame:
    """Join ``df`` with ``per_tenant`` (at most one row per ``key``) on ``key``.

    ``how`` is any join type that keeps ``df`` on the left: inner, left,
    left_semi or left_anti.
    """
    if per_tenant.count() <= max_broadcast_rows:
        return _keep_order(df.join(F.broadcast(per_tenant), on=key, how=how), df)
    spread = per_tenant.select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
                               .alias("_salt"))
    # Spark hashes no maps; the other columns spread the rows.
    hashed = [F.col(f.name) for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*hashed),
                                           F.lit(salts)).cast("int"))
    return _keep_order(salted.join(spread, on=[key, "_salt"], how=how).drop("_salt"), df)


def _keep_order(joined: DataFrame, left: DataFrame) -> DataFrame:
    """The left side's columns in their order, then the columns the join added."""
    added = [c for c in joined.columns if c not in left.columns]
    return joined.select(*left.columns, *added)


def join_checked(df: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a large ``df`` with a lookup side, broadcasting it only when counted small.

    Beyond the row limit this is a shuffle join; adaptive execution then
    splits partitions made large by hot keys.
    """
    if small.count() <= max_broadcast_rows:
        return _keep_order(df.join(F.broadcast(small), on=on, how=how), df)
    return _keep_order(df.join(small, on=on, how=how), df)
