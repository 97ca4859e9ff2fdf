"""A dataset manifest: Merkle trees over the rows of a table.

Every row has a digest.  The rows of one group, in order, are the leaves of a
tree in which each node is the digest of up to three neighbours; the groups'
roots are the leaves of one more tree, whose root stands for the whole table.
With the siblings on its way up (its path), a row can be checked against the
root alone.

Nodes are worked on in aligned blocks, each one row that holds every level of
its part of the tree as one string of hexadecimal digests.  Substrings of
fixed width are hashed into the next level, and those beside a node are its
siblings.  The blocks' own roots are the nodes of the next round, so no task
holds more than one block, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from correspond.functions.joins import attach_per_tenant
from correspond.functions.persist import materialize
from correspond.functions.ranking import ordinal_ids

HEIGHT = 5  # levels above a block's nodes

# A level is the concatenated hexadecimal digests of its nodes, 64 characters
# each, kept as bytes so that a substring costs no more than its own length.
NEXT_LEVEL = """cast(array_join(transform(sequence(0, (length({level}) - 1) div 192),
    run -> sha2(substring({level}, run * 192 + 1, 192), 256)), '') AS binary)"""
LEVELS = f"""aggregate(widths, array(level), (done, width) ->
    concat(done, array({NEXT_LEVEL.format(level='element_at(done, -1)')})))"""
# The parts of a level on either side of a node within its run of three; one
# node of the level stands for ``width`` nodes of the block.
SIBLINGS = """transform(widths, (width, up) -> named_struct(
    'left', cast(substring(levels[up], (member.at div width div 3) * 192 + 1, member.at div width % 3 * 64) AS string),
    'right', cast(substring(levels[up], (member.at div width) * 64 + 65, (2 - member.at div width % 3) * 64) AS string)))
    """


def row_digest(*values: Column) -> Column:
    """SHA-256 over all values, each preceded by its length in bytes; a NULL is ``-``."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to when it is hashed with its siblings, level by level."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside.left, node, beside.right), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 over all siblings of a path, from the leaf upwards and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside.left, beside.right)), ""), 256)


def _prove(nodes: DataFrame, sizes: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """Each node's path and root within its tree, and every tree's root.

    ``nodes`` has ``tree``, ``place`` (from 0), ``digest`` and ``item``;
    ``sizes`` has the number ``n`` of nodes of each tree.
    """
    full = 3 ** height
    member = F.struct((F.col("place") % full).cast("int").alias("at"), "digest", "item")
    blocks = nodes.groupBy("tree", F.expr(f"place div {full}").alias("block")).agg(
        F.array_sort(F.collect_list(member), lambda a, b: a["at"] - b["at"]).alias("members"))
    # A tree that fits into one block ends at its root, the others' blocks have full height.
    widths = F.filter(F.array(*[F.lit(3 ** i) for i in range(height)]), lambda width: F.col("n") > width)
    blocks = materialize(
        attach_per_tenant(blocks, sizes, key="tree").withColumn("widths", widths)
        .withColumn("level", F.array_join("members.digest", "").cast("binary"))
        .withColumn("levels", F.expr(LEVELS)).drop("level"))
    tops = blocks.select("tree", F.col("block").alias("place"),
                         F.element_at("levels", -1).cast("string").alias("digest"), "block")
    sizes = sizes.select("tree", F.ceil(F.col("n") / full).alias("n"))
    if sizes.filter("n > 1").isEmpty():
        roots = tops.select("tree", F.col("digest").alias("root"))
        blocks = blocks.withColumn("root", F.element_at("levels", -1).cast("string")) \
            .withColumn("above", F.expr("cast(array() AS array<struct<left: string, right: string>>)"))
    else:
        above, roots = _prove(tops.withColumn("item", F.col("block")).drop("block"), sizes, height)
        blocks = blocks.join(above.select("tree", F.col("item").alias("block"), "root",
                                          F.col("path").alias("above")), ["tree", "block"])
    proved = blocks.select("tree", "root", F.expr(
        f"inline(transform(members, member -> struct(member.item AS item, concat({SIBLINGS}, above) AS path)))"))
    return proved, roots


def _placed(nodes: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """The nodes with their places in their trees, and the trees' sizes."""
    nodes = ordinal_ids(nodes, ["tree"], order, "place").withColumn("place", F.col("place") - 1)
    return nodes, materialize(nodes.groupBy("tree").agg(F.count("*").alias("n")))


def merkle_proofs(df: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id",
                  height: int = HEIGHT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that carry their digest in ``leaf``.

    The leaves of a group are in ascending ``order``, equal ones by digest,
    NULL first; so are the groups, and a NULL group is one of its own.  A
    group of one row has its leaf as subroot, and a table of one group its
    subroot as root.  ``path`` lists the siblings on either side, level by
    level, for :func:`fold_path`.  Existing columns of these names are
    replaced.  An empty table gives an empty result.  ``height`` sets how many
    levels a task works on at once, not the result.
    """
    made = ["subroot", "root", "path"]
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in made]
    # A group's name begins with a mark, so that NULL comes before the empty name.
    tree = F.coalesce(F.concat(F.lit("="), df[f"`{group}`"].cast("string")), F.lit(""))
    leaves = materialize(df.select(tree.alias("tree"), df[f"`{order}`"].alias("order"), df[f"`{leaf}`"].alias("digest"),
                                   F.struct(*kept).alias("item")))
    rows, subroots = _prove(*_placed(leaves, ["order", "digest"]), height)
    forest = subroots.select(F.lit("").alias("tree"), F.col("root").alias("digest"), F.col("tree").alias("item"))
    groups, _ = _prove(*_placed(forest, ["item"]), height)
    rows = attach_per_tenant(rows.withColumnRenamed("root", "subroot"), materialize(groups.select(
        F.col("item").alias("tree"), "root", F.col("path").alias("over"))), key="tree")
    return rows.select("item.*", "subroot", "root", F.concat("path", "over").alias("path"))
