"""Approximate nearest neighbours by cosine, with a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector is then put into one of
its leaves.  A query walks the tree with a priority queue that always opens
the nearest unopened branch next, so it meets the leaves in order of promise.
How many leaves it visits is calibrated: the number grows until sample
queries, checked against all vectors, find the wanted share of their true
neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from correspond.functions.persist import materialize

SAMPLE = 20_000        # vectors that the tree is fitted on, about
CALIBRATION = 200      # sample queries that set the number of leaves to visit, about
BRANCHES = 8
LEAF_SHARE = 1 / 128   # a cluster of less than this share of the sample isn't split
CELL_ROWS = 4_000      # vectors and queries of a leaf that are compared in one go


def usable(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class ClusterTree:
    """Nested clusters of unit vectors; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.random = np.random.default_rng(seed)
        self.n_leaves = 0
        self.least = max(16, int(len(sample) * LEAF_SHARE))
        self.root = self._grow(sample)

    def _grow(self, points: np.ndarray):
        """A leaf's number, or the centres of a node's branches and the branches."""
        groups = self._split(points) if len(points) >= 2 * self.least else []
        if len(groups) < 2:
            self.n_leaves += 1
            return self.n_leaves - 1
        centres = np.array([_unit(g.mean(axis=0)) for g in groups])
        return centres, [self._grow(g) for g in groups]

    def _split(self, points: np.ndarray) -> list[np.ndarray]:
        centres = points[self.random.choice(len(points), min(BRANCHES, len(points)), replace=False)]
        for _ in range(10):
            nearest = (points @ centres.T).argmax(axis=1)
            centres = np.array([_unit(points[nearest == i].mean(axis=0)) if (nearest == i).any() else c
                                for i, c in enumerate(centres)])
        nearest = (points @ centres.T).argmax(axis=1)
        return [points[nearest == i] for i in np.unique(nearest)]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaves = np.zeros(len(points), np.int64)
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                leaves[rows] = node
                continue
            nearest = (points[rows] @ node[0].T).argmax(axis=1)
            todo += [(branch, rows[nearest == i]) for i, branch in enumerate(node[1])]
        return leaves

    def best_leaves(self, point: np.ndarray, count: int, sizes: dict[int, int], least: int) -> list[int]:
        """The first leaves that a best-bin-first walk reaches.

        There are ``count`` of them, or more until they hold ``least`` vectors
        together; ``sizes`` has the number of vectors in each leaf.
        """
        queue, order, leaves, held = [(-1.0, 0, self.root)], 0, [], 0
        while queue and (len(leaves) < count or held < least):
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                leaves.append(node)
                held += sizes.get(node, 0)
                continue
            for nearness, branch in zip(node[0] @ point, node[1]):
                order += 1
                heapq.heappush(queue, (-float(nearness), order, branch))
        return leaves


def _unit(vector: np.ndarray) -> np.ndarray:
    return vector / max(np.linalg.norm(vector), 1e-300)


def top_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                k: int) -> Iterator[tuple[int, int, float]]:
    """``(query, vector, cosine)`` of each query's ``k`` best of these vectors.

    A matrix product finds the candidates; each one's cosine is then computed
    the same way whatever the others are, so equal vectors tie exactly.
    """
    lengths, near = np.sqrt((vectors * vectors).sum(axis=1)), usable(queries) @ usable(vectors).T
    near[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -2.0)
    for row, query in enumerate(queries):
        rows = np.flatnonzero(near[row] >= max(least[row], -2.0) - 1e-9)
        score = (vectors[rows] * query).sum(axis=1) / (lengths[rows] * np.sqrt((query * query).sum()))
        for i in np.lexsort((ids[rows], -score))[:k]:
            yield int(query_ids[row]), int(ids[rows[i]]), float(score[i])


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column, all equally long, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _best_of(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _exact(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """True neighbours of a few queries, by comparing them with every vector."""
    held = queries.toArrow()
    ids, points = held["id"].to_numpy(), _matrix(held["v"].combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = list(top_matches(points, ids, _matrix(batch[1]), batch[0].to_numpy(), k))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)],
                                                     ["query_id", "vec_id", "score"])
    return _best_of(rows.select("id", "v").mapInArrow(compare, "query_id long, vec_id long, score double"), k)


def nearest_neighbours(df: DataFrame, is_query: str, k: int = 5, recall: float = 0.97,
                       vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors most similar to each query, as (query_id, rank, vec_id, score).

    ``is_query`` is an SQL condition on ``id`` that picks the queries; every
    other row is a candidate.  ``score`` is the cosine in double precision,
    ties go to the smaller id, and a query with fewer candidates gets them
    all.  Vectors that are NULL, empty or zero, hold a NULL or non-finite
    component, or differ in length from most take no part.
    """
    v = df[f"`{vector}`"]
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(df[f"`{vec_id}`"].alias("id"), v.cast("array<double>").alias("v")) \
        .filter(finite & F.exists(v, lambda x: x != 0) & F.col("id").isNotNull())
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return df.sparkSession.createDataFrame([], schema)
    rows, total = rows.filter(F.size("v") == sizes[0]["n"]), sizes[0]["count"]
    draw = lambda rows, n, salt: rows.filter(
        F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1 << 30)) < int(min(1.0, n / total) * (1 << 30)))
    sample = draw(rows, SAMPLE, 1).toArrow()
    tree = ClusterTree(usable(_matrix(sample["v"].combine_chunks())) if len(sample) else np.ones((1, sizes[0]["n"])))
    shared = df.sparkSession.sparkContext.broadcast(tree)

    @F.arrow_udf("bigint")
    def leaf(values: pa.Array) -> pa.Array:
        return pa.array(shared.value.leaf_of(usable(_matrix(values))) if len(values) else [], pa.int64())

    def leaves(count: int):
        @F.arrow_udf("array<bigint>")
        def visit(values: pa.Array) -> pa.Array:
            points = usable(_matrix(values)) if len(values) else []
            # A query is no neighbour of its own, so k vectors besides it are needed.
            return pa.array([shared.value.best_leaves(p, count, held, k + 1) for p in points], pa.list_(pa.int64()))
        return visit("v")

    # Where along its walk does each sample query meet its true neighbours?
    placed = materialize(rows.select("id", "v", leaf("v").alias("leaf")))
    counted = lambda side: {r["leaf"]: r["count"] for r in side.groupBy("leaf").count().collect()}
    held = counted(placed)
    trial = draw(placed, CALIBRATION, 2)
    truth = _exact(placed, trial, k).join(placed.select(F.col("id").alias("vec_id"), "leaf"), "vec_id")
    met = truth.join(trial.select(F.col("id").alias("query_id"), leaves(tree.n_leaves).alias("walk")), "query_id") \
        .select(F.array_position("walk", F.col("leaf")).alias("place")).toArrow()["place"].to_numpy()
    visits = int(np.quantile(met, recall, method="higher")) if len(met) else tree.n_leaves

    # Compare queries and vectors leaf by leaf.  A crowded leaf is cut into
    # cells on both sides, so no task holds all of it.
    asked = placed.filter(is_query).select("id", "v", F.explode(leaves(visits)).alias("leaf"))
    cells = lambda counts: F.create_map(*[x for number, n in counts.items()
                                          for x in (F.lit(number), F.lit(-(-n // CELL_ROWS)))] or
                                        [F.lit(-1).cast("long"), F.lit(1)])
    parts, ask_parts = cells(held), cells(counted(asked))
    count = lambda side: F.coalesce(side[F.col("leaf")], F.lit(1))
    own = lambda side: F.pmod(F.xxhash64("id"), count(side)).cast("int")
    every = lambda side: F.explode(F.sequence(F.lit(0), (count(side) - 1).cast("int")))
    left = placed.withColumn("cell", own(parts)).withColumn("ask", every(ask_parts))
    right = asked.withColumn("ask", own(ask_parts)).withColumn("cell", every(parts))

    def compare(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = list(top_matches(_matrix(queries["v"].combine_chunks()), queries["id"].to_numpy(),
                                 _matrix(candidates["v"].combine_chunks()), candidates["id"].to_numpy(), k)) \
            if len(candidates) and len(queries) else []
        columns = zip(*found) if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    key = ["leaf", "cell", "ask"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    return _best_of(found, k)
