"""Exact search for the highest inner products, by refining histograms of scores.

Every query is scored against every vector, but no list of scores is kept.
Each task counts its scores in a few wide ranges; the counts of all tasks tell
in which range a query's k-th highest score lies.  That range is divided again
until it holds a single value.  A last pass keeps the scores that reach it.

Queries are taken in blocks of bounded size, so a task holds one block and a
batch of vectors, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from correspond.functions.persist import materialize

QUERIES = 1024        # queries of a block, about
RANGES = 1024         # ranges that a query's scores are counted in
VECTORS = 2048        # vectors that a task scores at once
LARGEST = 2 ** 26     # a component of this size could make a score overflow


class Scores:
    """A block of queries and what is known about each one's k-th highest score.

    It is at least ``low``, and ``higher`` scores lie above its range.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, largest: int, k: int):
        most = points.shape[1] * largest ** 2
        # Products of doubles are exact, and faster, as long as sums stay below 2 ** 53.
        self.kind = np.float64 if most < 2 ** 53 else np.int64
        self.ids, self.points, self.k = ids, points.astype(self.kind), k
        self.low, self.higher = np.full(len(ids), -most), np.zeros(len(ids), np.int64)
        self.width = 1
        while self.width * RANGES <= 2 * most:
            self.width *= RANGES

    def of(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Vector ids, a matrix of scores, and which of these are a query with itself."""
        for batch in batches:
            for start in range(0, len(batch), VECTORS):
                part = batch.slice(start, VECTORS)
                ids = part[0].to_numpy()
                yield ids, (self.points @ matrix(part[1]).astype(self.kind).T).astype(np.int64), self.ids[:, None] == ids

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``(query, place, n)``: scores by range, down to where this task alone has k of them."""
        total = np.zeros(len(self.ids) * RANGES, np.int64)
        first = np.arange(len(self.ids))[:, None] * RANGES
        for _, scores, own in self.of(batches):
            place = (scores - self.low[:, None]) // self.width
            inside = (place >= 0) & (place < RANGES) & ~own
            total += np.bincount((place + first)[inside], minlength=len(total))
        total = total.reshape(len(self.ids), RANGES)
        above = total[:, ::-1].cumsum(axis=1)[:, ::-1] - total
        query, place = np.nonzero((total > 0) & (above + self.higher[:, None] < self.k))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(total[query, place])],
                                         ["query", "place", "n"])

    def refine(self, counts: DataFrame) -> None:
        """Narrow each query's range to the part that holds its k-th highest score."""
        down = Window.partitionBy("query").orderBy(F.desc("place"))
        summed = counts.groupBy("query", "place").agg(F.sum("n").alias("n")).withColumn(
            "above", F.sum("n").over(down) - F.col("n"))
        known = self.higher.tolist()
        found = summed.groupBy("query").agg(F.collect_list(F.struct("place", "above", "n")).alias("places")).toArrow()
        for query, places in zip(*(c.to_pylist() for c in found.columns)):
            for p in places:
                if known[query] + p["above"] < self.k <= known[query] + p["above"] + p["n"]:
                    self.low[query] += p["place"] * self.width
                    self.higher[query] += p["above"]
        self.width //= RANGES

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``(query_id, vec_id, score)`` of scores that reach the k-th, at most k a query and batch."""
        for ids, scores, own in self.of(batches):
            query, row = np.nonzero((scores >= self.low[:, None]) & ~own)
            score = scores[query, row]
            order = np.lexsort((ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            kept = np.arange(len(query)) - np.searchsorted(query, query) < self.k
            yield pa.RecordBatch.from_arrays([pa.array(self.ids[query[kept]]), pa.array(ids[row[kept]]), pa.array(score[kept])],
                                             ["query_id", "vec_id", "score"])


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column, all equally long."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(rows: DataFrame, queries: DataFrame, largest: int, k: int) -> DataFrame:
    held = queries.toArrow()
    block = Scores(held["id"].to_numpy(), matrix(held["v"].combine_chunks()), largest, k)
    while block.width:
        block.refine(rows.mapInArrow(block.count, "query long, place long, n long"))
    return rows.mapInArrow(block.best, "query_id long, vec_id long, score long")


def top_scores(df: DataFrame, is_query: str, k: int = 10, scale: int = 1024, vec_id: str = "vec_id",
               vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest integer inner products, as (query_id, rank, vec_id, score).

    Components become ``floor(scale * x)``.  ``is_query`` is an SQL condition on
    ``id`` that picks the queries; all rows with another id are candidates, of
    equal scores the smaller ids win, and a query with fewer candidates gets
    them all.  Vectors of different lengths aren't compared.  A NULL id takes
    no part, nor does a vector that is NULL or empty, or holds a component that
    is NULL, not finite, or 2 ** 26 or larger after scaling.
    """
    scaled = F.transform(df[f"`{vector}`"], lambda x: F.floor(x.cast("double") * scale))
    plain = F.forall(df[f"`{vector}`"], lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    usable = df.filter(plain & (F.size(df[f"`{vector}`"]) > 0) & df[f"`{vec_id}`"].isNotNull())
    rows = materialize(usable.select(df[f"`{vec_id}`"].cast("long").alias("id"), scaled.cast("array<int>").alias("v")))
    size = F.greatest(F.abs(F.array_max("v")), F.abs(F.array_min("v")))
    lengths = rows.groupBy(F.size("v").alias("length")).agg(
        F.max(size).alias("largest"), F.sum(F.expr(f"int({is_query})")).alias("queries")).filter("queries > 0").collect()
    found = df.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    for length in lengths:
        alike = rows.filter(F.size("v") == length["length"])
        blocks = -(-length["queries"] // QUERIES)
        for number in range(blocks):
            asked = alike.filter(is_query).filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number)
            found = found.union(_search(alike, asked, length["largest"], k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
