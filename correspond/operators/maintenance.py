"""Table maintenance: tenant selection, as-of views, purges, derived tables.

Tenant sets are passed as DataFrames of ids (or plain id lists, turned into
one), and applied with semi and anti joins, so a set of millions of tenants
works the same as a handful.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from correspond.functions.joins import attach_per_tenant, join_checked
from correspond.functions.persist import materialize

NAMED_LOADS = 1_000     # loads that a filter names one by one


def tenant_ids(spark: SparkSession, tenants: DataFrame | Iterable[int]) -> DataFrame:
    """A one-column (user_id) DataFrame of the chosen tenants."""
    if isinstance(tenants, DataFrame):
        col = tenants.columns[0]
        return tenants.select(F.col(col).cast("long").alias("user_id")).distinct()
    rows = [(int(t),) for t in tenants]
    return spark.createDataFrame(rows, T.StructType([T.StructField("user_id", T.LongType())]))


def tenant_scan(table: DataFrame, tenants: DataFrame) -> DataFrame:
    """Rows of the chosen tenants, unchanged, repeats kept.

    The tenant set is broadcast after a size check (or salted beyond it), so a
    large tenant's rows are not hashed into one task.
    """
    return attach_per_tenant(table, tenants.select("user_id").distinct(), how="left_semi")


def as_of_scan(table: DataFrame, ts) -> DataFrame:
    """Rows loaded at or before ``ts``; NULL load times are left out."""
    return table.where(F.col("created_at") <= F.lit(ts).cast("timestamp"))


def without_tenants(table: DataFrame, tenants: DataFrame, key: str = "user_id") -> DataFrame:
    """``table`` minus the chosen tenants' rows; rows with a NULL tenant stay."""
    ids = tenants.select(F.col("user_id").alias(key)).distinct()
    return attach_per_tenant(table, ids, key=key, how="left_anti")


def progress_without_tenants(events: DataFrame, identities: DataFrame,
                             tenants: DataFrame) -> DataFrame:
    """Progress notices minus those naming an account of a removed tenant."""
    gone = (identities.join(tenants.select("user_id"), on="user_id", how="left_semi")
            .select(F.col("uid").alias("_tenant_uid")).distinct())
    tagged = events.withColumn("_tenant_uid", F.get_json_object("payload", "$.tenant_uid"))
    return tagged.join(gone, on="_tenant_uid", how="left_anti").drop("_tenant_uid")


def stale_tenants(accounts: DataFrame, messages: DataFrame, now, max_age_minutes: int = 60
                  ) -> DataFrame:
    """Accounts with mail whose derived data is missing or older than the limit."""
    cutoff = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {int(max_age_minutes)} MINUTES")
    with_mail = messages.select("user_id").distinct()
    return (accounts.select(F.col("id").alias("user_id"), "updated_derived_tables")
            .where(F.col("updated_derived_tables").isNull()
                   | (F.col("updated_derived_tables") < cutoff))
            .join(with_mail, on="user_id", how="left_semi")
            .select("user_id").distinct())


def stamp_accounts(accounts: DataFrame, tenants: DataFrame, now) -> DataFrame:
    """Accounts with ``updated_derived_tables`` set to ``now`` for the chosen tenants."""
    chosen = tenants.select(F.col("user_id").alias("id"), F.lit(True).alias("_hit"))
    return (accounts.join(chosen, on="id", how="left")
            .withColumn("updated_derived_tables",
                        F.when(F.col("_hit"), F.lit(now).cast("timestamp"))
                        .otherwise(F.col("updated_derived_tables")))
            .select("id", "real_name", "created_base_tables", "updated_derived_tables"))


def repair_loads(messages: DataFrame, recipients: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One whole row for every (user_id, message_id), the recipient rows that belong to it, and the loads that lose rows.

    Of several rows the one loaded first stays; ties go to the smallest row,
    comparing the columns in order, NULL first.  Recipient rows go if a
    dropped row has their load time and the kept one has not.  Only the rows
    of repeated messages are compared; ``load`` names the load of each row.
    """
    message = ["user_id", "message_id"]
    # NULLs are equal within a struct, so messages without an id are found again too.
    keyed = messages.withColumn("_message", F.struct(*message))
    repeated = materialize(messages.groupBy(*message).agg(F.count(F.lit(1)).alias("_rows"))
                           .where(F.col("_rows") > 1).select(F.struct(*message).alias("_message")))
    copies = materialize(join_checked(keyed, repeated, on=["_message"], how="left_semi").drop("_message"))
    first = F.min(F.struct(F.col("created_at").alias("loaded"), F.struct(*messages.columns).alias("row")))
    found = materialize(copies.groupBy(*message).agg(first.alias("first"), F.min("created_at").alias("kept"),
                                                     F.max("created_at").alias("last")))
    kept = join_checked(keyed, repeated, on=["_message"], how="left_anti").drop("_message").unionByName(
        found.select("first.row.*"))
    times = found.where(F.col("kept") < F.col("last")).select(*message, "kept")
    others = materialize(join_checked(copies.select(*message, "created_at"), times, on=message)
                         .where(F.col("created_at") > F.col("kept")).select(*message, "created_at").distinct())
    left = join_checked(recipients, others, on=[*message, "created_at"], how="left_anti")
    changed = materialize(copies.select("load").exceptAll(found.select("first.row.load")).distinct())
    # Loads known to change needn't be searched again, so the scan skips the files of those named here.
    known = [r.load for r in changed.limit(NAMED_LOADS).collect()]
    lost = join_checked(recipients.where(~F.col("load").isin(known)), others, on=[*message, "created_at"], how="left_semi")
    return kept, left, changed.union(lost.select("load")).distinct()
