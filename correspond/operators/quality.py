"""Data-quality checks: keys, address case, result comparison, duplicates.

Keys are not enforced by the storage, so they are checked after every
rebuild.  All checks are aggregations with map-side combine; none collects
rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from correspond.functions.joins import join_checked


def primary_key_check(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Row count versus distinct key count; NULL counts as a value."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(F.struct(*keys)).alias("distinct_keys")) \
        .select(F.lit(table_name).alias("table_name"), "rows", "distinct_keys",
                (F.col("rows") == F.col("distinct_keys")).alias("ok"))


def primary_key_check_by(df: DataFrame, group: list[str], keys: list[str]) -> DataFrame:
    """The key check within each group (e.g. per tenant)."""
    return (df.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*keys)).alias("distinct_keys"))
            .withColumn("ok", F.col("rows") == F.col("distinct_keys")))


def lower_case_check(df: DataFrame, column: str, group: list[str] | None = None) -> DataFrame:
    """Case collisions and values not in lower case, per group."""
    group = group if group is not None else ["user_id"]
    c = F.col(column)
    return (df.groupBy(*group)
            .agg(F.count_distinct(c).alias("distinct_raw"),
                 F.count_distinct(F.lower(c)).alias("distinct_lower"),
                 F.count_if(c != F.lower(c)).alias("not_lower"))
            .select(*group, "distinct_raw", "distinct_lower",
                    (F.col("distinct_raw") == F.col("distinct_lower")).alias("ok"),
                    "not_lower"))


def result_compare(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every surplus copy on either side, comparing whole rows as bags.

    Rows of ``a`` count up and those of ``b`` down; what doesn't come out even
    is repeated as often as it is left over.
    """
    cols = a.columns
    both = a.select(F.lit(1).alias("_copies"), *cols).union(b.select(F.lit(-1), *cols))
    left = both.groupBy(*cols).agg(F.sum("_copies").alias("_copies")).where(F.col("_copies") != 0)
    side = F.when(F.col("_copies") > 0, "a_only").otherwise("b_only").alias("side")
    return left.select(side, *cols, F.explode(F.array_repeat(F.lit(0), F.abs("_copies").cast("int"))).alias("_copy")) \
        .drop("_copy")


def duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row whose (non-NULL) key occurs in two or more rows."""
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    repeated = (df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(*keys))
    return join_checked(df, repeated, on=keys, how="left_semi")


def invariant_report(tenants: DataFrame, relations: dict[str, DataFrame]) -> DataFrame:
    """The sixteen standing checks for every tenant, all reported.

    ``relations`` maps relation names to DataFrames (all with ``user_id``).
    A tenant with no rows in a relation passes its checks there.
    """
    key_checks = [
        ("messages", ["message_id"]),
        ("correspondent_ids", ["correspondent_name"]),
        ("correspondent_ids", ["correspondent_id"]),
        ("sender_name_pairs", ["email_address", "correspondent_name"]),
        ("recipient_only_addresses", ["email_address"]),
        ("owner_recipients", ["email_address"]),
        ("all_name_pairs", ["email_address", "correspondent_name"]),
        ("best_names", ["email_address"]),
        ("directory_rebuild", ["email_address"]),
        ("stored_emails", ["email_address"]),
    ]
    case_checks = ["recipient_only_name_pairs", "owner_recipients", "all_name_pairs",
                   "best_names", "directory_rebuild", "stored_emails"]
    parts = []
    for relation, keys in key_checks:
        r = primary_key_check_by(relations[relation], ["user_id"], keys)
        parts.append(r.select("user_id", F.lit(relation).alias("relation"),
                              F.lit("key:" + ",".join(keys)).alias("check_name"), "ok"))
    for relation in case_checks:
        r = lower_case_check(relations[relation], "email_address")
        parts.append(r.select("user_id", F.lit(relation).alias("relation"),
                              F.lit("lower:email_address").alias("check_name"), "ok"))
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    names = [(rel, "key:" + ",".join(keys)) for rel, keys in key_checks] + \
        [(rel, "lower:email_address") for rel in case_checks]
    checks = F.array(*[F.struct(F.lit(r).alias("relation"), F.lit(c).alias("check_name"))
                       for r, c in names])
    grid = tenants.select("user_id").distinct().select("user_id", F.inline(checks))
    return (grid.join(results, on=["user_id", "relation", "check_name"], how="left")
            .select("user_id", "relation", "check_name",
                    F.coalesce("ok", F.lit(True)).alias("ok")))
