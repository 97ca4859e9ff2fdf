"""Materialising intermediate results that several branches of a job reuse.

The directory feeds every resolved view; left lazy, each branch would
re-derive it and the plan would grow with every use.  ``materialize`` cuts
the lineage once: with a reliable checkpoint in the shared folder named by
``spark.checkpoint.dir`` when one is configured (this survives the loss of
executors), otherwise by persisting to memory and disk, which Spark rebuilds
from lineage if a block is lost.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpoint_configured(df: DataFrame) -> bool:
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return True
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return True
    return False


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame reading the stored result.

    Writing a checkpoint runs the plan a second time unless its blocks are
    cached, so the rows are persisted for the duration of the write.
    """
    if checkpoint_configured(df):
        held = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return held.checkpoint(eager=True)
        finally:
            held.unpersist(blocking=False)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
