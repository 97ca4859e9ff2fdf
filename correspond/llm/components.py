"""Connected components of a graph of links, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from correspond.functions.persist import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the
    smallest node reachable.

    Each round points every node to the smallest node among its neighbours'
    targets, then follows pointers once, so that long chains halve their
    length.  Nodes in no link, and links with a NULL end, are left out.
    """
    links = links.select("a", "b").dropna().filter("a <> b")
    links = materialize(links.union(links.select("b", "a")).distinct())
    roots = materialize(links.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("root")))
    while True:  # targets only ever fall, so this ends
        # The smallest target that a node or one of its neighbours points to is
        # offered to the node and to its own target, which joins whole trees.
        near = links.join(roots.select(F.col("node").alias("b"), "root"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        offers = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("best"))
        hooked = offers.select("node", "best").union(offers.select(F.col("root").alias("node"), "best")) \
            .groupBy("node").agg(F.min("best").alias("next"))
        hops = hooked.select(F.col("node").alias("next"), F.col("next").alias("hop"))
        moved = materialize(hooked.join(hops, "next", "left").join(roots, "node").select(
            "node", F.least("next", F.coalesce("hop", "next")).alias("next"), "root"))
        roots = moved.select("node", F.col("next").alias("root"))
        if moved.filter("next <> root").isEmpty():
            return roots
