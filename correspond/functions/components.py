"""Connected components of a graph of links, found with joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from correspond.functions.joins import join_checked
from correspond.functions.persist import materialize


def connected_components(links: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The smallest node that links ``(a, b)`` reach, as ``root`` for every linked ``node``.

    Links never lead from one value of the ``within`` columns to another, so
    node numbers may repeat between them.  Links with a NULL end, and from a
    node to itself, are ignored.

    In each round a node learns the smallest root known to its neighbours,
    passes it on to the root it had, and takes the root of its root, so that
    chains get shorter by more than half.  Roots only ever become smaller, so
    the rounds end.
    """
    group = list(within)
    links = links.select(*group, "a", "b").dropna().filter("a <> b")
    links = materialize(links.union(links.select(*group, "b", "a")).distinct())
    roots = links.groupBy(*group, F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root"))
    while True:
        roots = materialize(roots)
        heard = (join_checked(links, roots.withColumnRenamed("node", "b"), on=[*group, "b"])
                 .groupBy(*group, F.col("a").alias("node")).agg(F.min("root").alias("heard")))
        known = roots.join(heard, on=[*group, "node"]).withColumn("best", F.least("root", "heard"))
        told = (known.select(*group, "node", "best")
                .union(known.select(*group, F.col("root").alias("node"), "best"))
                .groupBy(*group, "node").agg(F.min("best").alias("next")))
        onward = told.select(*group, F.col("node").alias("next"), F.col("next").alias("onward"))
        moved = materialize(told.join(onward, on=[*group, "next"], how="left")
                            .join(roots, on=[*group, "node"])
                            .select(*group, "node", "root", F.least("next", "onward").alias("next")))
        if moved.filter("next < root").isEmpty():
            return roots
        roots = moved.select(*group, "node", F.col("next").alias("root"))
