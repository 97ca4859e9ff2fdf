"""The manifest against a plain recursive version of the tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from correspond.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for every leaf its siblings from the bottom to the top."""
    paths, owners, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf] += [level[j] for j in run if j != i]
        owners = [sum((owners[i] for i in run), []) for run in runs]
        level = [digest("".join(level[i] for i in run)) for run in runs]
    return level[0], paths


def plain_rows(data):
    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for key, source, text in data:
        groups.setdefault(source, []).append((key is not None, key or 0, digest("".join(map(framed, (key, source, text)))), key))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([r[2] for r in sorted(groups[s], key=lambda r: r[:3])]) for s in names}
    root, over = plain_tree([trees[s][0] for s in names])
    return sorted((str(r[3]), r[2], trees[s][0], root, digest("".join(path + above)))
                  for s, above in zip(names, over)
                  for r, path in zip(sorted(groups[s], key=lambda r: r[:3]), trees[s][1]))


@pytest.mark.parametrize("block", ["one group of several blocks", "odd rows"])
def test_proofs_equal_a_plain_tree(spark, block):
    if block == "odd rows":
        data = [(1, None, None), (2, None, "a\nb"), (2, None, "a\nb"), (None, None, "c"), (5, "", ""), (7, "é", "naïve"),
                (8, "z", "x" * 100_000), (3, "z", "\n"), (4, "z", "y"), (6, "z", "w")]
    else:
        data = [(i, "big" if i % 9 else "small", f"text {i}") for i in range(3 ** (manifest.HEIGHT + 1))]
    df = spark.createDataFrame(data, "doc_id long, source string, text string").withColumn("root", F.lit("old"))
    df = df.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    proved = manifest.merkle_proofs(df)
    got = proved.select("doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof"),
                        manifest.fold_path(F.col("leaf"), F.col("path")).alias("folded"),
                        manifest.fold_path(F.sha2("leaf", 256), F.col("path")).alias("forged")).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in got) == plain_rows(data)
    assert all(r.folded == r.root and r.forged != r.root for r in got)


def test_blocks_of_one_run_and_an_empty_table(spark):
    data = [(i, "only", str(i)) for i in range(32)]
    df = spark.createDataFrame(data, "doc_id long, source string, text string")
    df = df.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    got = manifest.merkle_proofs(df, height=1).select("*", manifest.path_digest(F.col("path")).alias("proof")).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in got) == plain_rows(data)
    assert manifest.merkle_proofs(df.limit(0)).collect() == []
