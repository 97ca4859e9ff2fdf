"""Rebuilding derived data: the stored directory and the resolved views.

The directory is one Parquet dataset with a row for each address.  Names and
emails are views of it, so both change with a single write.  Tenants are dealt
into partitions, and a refresh or a purge writes only those that hold one of
the chosen tenants; nothing of a replaced partition stays behind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from correspond.functions.persist import materialize
from correspond.operators import maintenance
from correspond.plans.mailbox import Mailbox
from correspond.sources.facts import overwrite_partitions, read_dataset

PARTITIONS = 32
DIRECTORY_SCHEMA = ("user_id bigint, correspondent_id bigint, correspondent_name string, email_address string, "
                    "tenants int")


@dataclass
class RebuildResult:
    summary: DataFrame
    accounts: DataFrame


def _partition(tenant: Column) -> Column:
    return F.pmod(F.xxhash64(tenant), F.lit(PARTITIONS)).cast("int")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return read_dataset(spark, path, DIRECTORY_SCHEMA)


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """The stored directory; without rows if there is none."""
    return _stored(spark, path).where(F.col("user_id").isNotNull()).drop("tenants")


def _write(rows: DataFrame, partitions: DataFrame, path: str) -> None:
    # A partition without rows wouldn't be replaced, so each gets an empty one.
    blank = partitions.select(*[F.lit(None).cast(t).alias(n) for n, t in rows.dtypes if n != "tenants"], "tenants")
    overwrite_partitions(rows.unionByName(blank), path, "tenants", ["user_id", "email_address"], gather=True)


def save_directory(directory: DataFrame, path: str) -> None:
    """Replace the whole stored directory."""
    every = directory.sparkSession.range(PARTITIONS).select(F.col("id").cast("int").alias("tenants"))
    _write(directory.withColumn("tenants", _partition(F.col("user_id"))), every, path)


def replace_tenants(path: str, tenants: DataFrame, fresh: DataFrame | None = None) -> None:
    """Replace the chosen tenants' rows of the stored directory by ``fresh``, or remove them."""
    spark = tenants.sparkSession
    touched = materialize(tenants.select(_partition(F.col("user_id")).alias("tenants")).distinct())
    # At most one number for each partition, so that the scan skips the others' files.
    numbers = [r.tenants for r in touched.collect()]
    rows = maintenance.without_tenants(_stored(spark, path).where(
        F.col("tenants").isin(numbers) & F.col("user_id").isNotNull()), tenants)
    if fresh is not None:
        rows = rows.unionByName(fresh.withColumn("tenants", _partition(F.col("user_id"))))
    _write(materialize(rows), touched, path)


def register_directory(spark: SparkSession, path: str, name: str) -> None:
    """Make the stored directory a catalog table with fresh statistics.

    ``<name>_names`` and ``<name>_emails`` are its two views.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, "parquet")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    for view, columns in (("names", "DISTINCT user_id, correspondent_name, correspondent_id"),
                          ("emails", "user_id, email_address, correspondent_id")):
        spark.sql(f"CREATE OR REPLACE VIEW {name}_{view} AS SELECT {columns} FROM {name} WHERE user_id IS NOT NULL")


def derived_summary(mb: Mailbox) -> DataFrame:
    """Per tenant with mail: correspondents, addresses, inbound and outbound rows."""
    tenants = mb.messages.select("user_id").distinct()
    d = mb.directory.groupBy("user_id").agg(
        F.countDistinct("correspondent_id").alias("correspondents"),
        F.count(F.lit(1)).alias("addresses"))
    inbound = mb.inbound.groupBy("user_id").agg(F.count(F.lit(1)).alias("inbound"))
    outbound = mb.outbound.groupBy("user_id").agg(F.count(F.lit(1)).alias("outbound"))
    return (tenants.join(d, on="user_id", how="left")
            .join(inbound, on="user_id", how="left")
            .join(outbound, on="user_id", how="left")
            .select("user_id",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("correspondents", "addresses", "inbound", "outbound")]))


def rebuild_derived(mb: Mailbox, path: str, now) -> RebuildResult:
    """Store every tenant's directory and recompute the views from it; stamp the accounts."""
    save_directory(mb.computed_directory, path)
    published = Mailbox(mb.messages, mb.recipients, mb.accounts, mb.identities,
                        stored_directory=read_directory(mb.messages.sparkSession, path))
    tenants = mb.messages.select("user_id").distinct()
    return RebuildResult(derived_summary(published), maintenance.stamp_accounts(mb.accounts, tenants, now))


def of_tenants(mb: Mailbox, tenants: DataFrame) -> Mailbox:
    """The mailbox with only the chosen tenants' mail."""
    return Mailbox(maintenance.tenant_scan(mb.messages, tenants), maintenance.tenant_scan(mb.recipients, tenants),
                   mb.accounts, maintenance.tenant_scan(mb.identities, tenants))


def refresh_stale(mb: Mailbox, path: str, now) -> RebuildResult:
    """Rebuild only stale tenants; others keep their stored directory rows."""
    stale = materialize(maintenance.stale_tenants(mb.accounts, mb.messages, now))
    replace_tenants(path, stale, of_tenants(mb, stale).computed_directory)
    summary = stale.select("user_id", F.lit(now).cast("timestamp").alias("refreshed_at"))
    return RebuildResult(summary, maintenance.stamp_accounts(mb.accounts, stale, now))
