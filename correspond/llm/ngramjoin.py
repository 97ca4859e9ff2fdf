"""Linking documents whose sets of word n-grams have a high Jaccard similarity.

Two sets that are similar enough share one of their first few n-grams when
all sets are sorted by one common order.  The order puts rare n-grams first,
so most documents have nothing but n-grams of their own there and drop out.
What remains is joined on those n-grams, thinned out by length, position and
distribution, and verified once per pair.

How each step stays in proportion to the input:

* Documents with equal sets are one node, so copies cost nothing extra.
* Very frequent n-grams (passages that many documents share) are found first
  and sorted last.  Of the others, a fixed range of hashes comes first, and
  only n-grams that can be among a node's first ones are counted.
* Nodes that share an n-gram are first compared with a few leaders instead of
  each other.  Only pairs that the links found so far leave in different
  components are then compared in full, since no other pair can change a
  component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from correspond.functions.joins import join_checked
from correspond.functions.persist import materialize
from correspond.llm.components import connected_components
from correspond.llm.texts import ddl, small_batches, worker_state
from correspond.session import scratch_path

FIRST_RANGE = 0.25   # share of the hashes that come first in the common order
BINS = 160           # bins of the distribution filter
COUNTED = 8_000      # documents of a task, about, among which frequent n-grams are noticed
HOT_IN_BATCH = 3     # of these, so many documents make an n-gram a candidate for the frequent
HOT_SHARE = 0.0002   # ones, plus this share of them
MAX_HOT = 400_000    # frequent n-grams that every task holds
LEADERS = 3

MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9)]
CLASS_BITS = 62


class WordHashes(dict):
    """Remembers the 64-bit hash of every word, up to a bound on memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 250_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts' bytes, one at a time; a NULL text is empty."""
    return (value.as_py() or b"" for value in texts.cast(pa.binary()))


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the text's words, A-Z in lower case."""
    words = text.lower().split()
    known = worker_state(WordHashes, WordHashes)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def ngram_set(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams.

    A text of fewer than ``n`` words has its whole sequence as its only
    n-gram; a text without words has none.
    """
    words = word_hashes(text)
    size = min(n, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = (total ^ words[i:len(words) - size + 1 + i]) * MIX[0]
        total ^= total >> np.uint64(32)
    total = (total * MIX[1]) ^ (total >> np.uint64(29))
    return np.unique(total * MIX[2])


def prefix_length(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many first n-grams must hold a shared one if the similarity suffices."""
    return size - (size * percent + 99) // 100 + 1


def frequent_ngrams(texts: DataFrame, n: int) -> np.ndarray:
    """The most frequent n-grams of all texts, at most ``MAX_HOT``, most frequent last.

    They only shape the common order, so it doesn't matter that an n-gram
    must be frequent among some ``COUNTED`` documents to be noticed.
    """
    def frequent(sets: list[np.ndarray], total: int) -> pa.RecordBatch:
        every = np.concatenate([np.zeros(0, np.uint64), *sets])
        every.sort()
        # In sorted order, a key is frequent if the entry ``further`` places on is the same.
        further = math.ceil(HOT_IN_BATCH + HOT_SHARE * total) - 1
        keys = np.unique(every[further:][every[further:] == every[:max(0, len(every) - further)]])
        docs = np.searchsorted(every, keys, "right") - np.searchsorted(every, keys)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(docs)], ["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, total = [], 0
        for batch in batches:
            sets.append(np.concatenate([np.zeros(0, np.uint64), *(ngram_set(v, n) for v in utf8(batch[0]))]))
            total += len(batch)
            if total >= COUNTED:
                yield frequent(sets, total)
                sets, total = [], 0
        yield frequent(sets, total)

    hot = materialize(texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    least, total = 0, 0
    for row in hot.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        total += row["count"]
        if total > MAX_HOT:
            least = row["n"] + 1
            break
    rows = hot.filter(F.col("n") >= least).toArrow()
    return np.sort(rows["key"].to_numpy().view(np.uint64))


def _ordered(keys: np.ndarray, hot: np.ndarray, needed: int) -> tuple[np.ndarray, int, int]:
    """The n-grams that may be among the first ``needed``, tagged with their class.

    Classes are the first range of hashes, the other hashes, and frequent
    n-grams; a class is left out when those before it suffice.  Also returns
    how many n-grams the first two classes contribute.
    """
    at = np.minimum(np.searchsorted(hot, keys), max(0, len(hot) - 1))
    frequent = hot[at] == keys if len(hot) else np.zeros(len(keys), bool)
    early = ~frequent & (keys < np.uint64(int(FIRST_RANGE * 2 ** 64)))
    classes = [keys[early], keys[~frequent & ~early], keys[frequent]]
    kept, total = [], 0
    for number, members in enumerate(classes):
        kept.append((members >> np.uint64(2)) | np.uint64(number << CLASS_BITS) if total < needed
                    else members[:0])
        total += len(kept[-1])
    return np.concatenate(kept).view(np.int64), len(kept[0]), len(kept[1])


def _describe(texts: DataFrame, n: int, percent: int, hot: np.ndarray) -> DataFrame:
    """Per document: node (a digest of its set), set size, class sizes, bins, first n-grams."""
    kind = pa.struct([("node", pa.int64()), ("size", pa.int64()), ("early", pa.int64()),
                      ("middle", pa.int64()), ("bins", pa.list_(pa.int32())), ("keys", pa.list_(pa.int64()))])
    shared = texts.sparkSession.sparkContext.broadcast(hot)

    @F.arrow_udf(ddl(kind))
    def describe(values: pa.Array) -> pa.Array:
        rows, met = [], set()
        for value in utf8(values):
            found = ngram_set(value, n)
            if not len(found):
                rows.append({"size": 0})
                continue
            node = xxhash.xxh3_64_intdigest(found.tobytes()) >> 1
            row = {"node": node, "size": len(found)}
            if node not in met:  # another copy in this batch has already brought the rest
                met.add(node)
                keys, early, middle = _ordered(found, shared.value, prefix_length(len(found), percent))
                row |= {"early": early, "middle": middle, "keys": keys,
                        "bins": np.bincount((found >> np.uint64(40)).astype(np.int64) % BINS, minlength=BINS)}
            rows.append(row)
        return pa.array(rows, kind)

    return texts.select("doc_id", describe("text").alias("d")).select("doc_id", "d.*")


def _lists(values: pa.Array | np.ndarray, sizes) -> pa.ListArray:
    """``values`` cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, sizes)), pa.int32()), values)


def _first_keys(shared: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``(key, node, size, place, alone)`` for the shared n-grams among each node's first ones.

    ``alone`` has an entry for each class that the node brings: how many of its
    n-grams up to there no other node brings.
    """
    kind = pa.list_(pa.struct([("key", pa.int64()), ("place", pa.int64()), ("alone", pa.list_(pa.int64()))]))

    @F.arrow_udf(ddl(kind))
    def first(found: pa.Array, size: pa.Array, early: pa.Array, middle: pa.Array) -> pa.Array:
        counts, keys = (c.to_numpy() for c in found.flatten().flatten())
        ends = np.cumsum(np.append(0, pc.list_value_length(found).to_numpy()))
        keys, rows = keys.view(np.uint64), []
        for start, end, n, a, b in zip(ends, ends[1:], size.to_pylist(), early.to_pylist(), middle.to_pylist()):
            key = keys[start:end]
            group = (key >> np.uint64(CLASS_BITS)).astype(int)
            order = np.lexsort((key, counts[start:end], group))
            key, group = key[order], group[order]
            # N-grams that no other node brings come first within their class.
            needed = prefix_length(n, percent)
            brought = np.array([a, b, n - a - b])[:1 + (a < needed) + (a + b < needed)]
            alone = (brought - np.bincount(group, minlength=len(brought))).cumsum()
            place = np.arange(1, len(key) + 1) + alone[group]
            kept = place <= needed
            rows.append((key[kept].view(np.int64), place[kept], alone))
        if not rows:
            return pa.array([], kind)
        sizes = [len(key) for key, _, _ in rows]
        alone = _lists(np.concatenate([np.tile(alone, len(key)) for key, _, alone in rows]),
                       np.repeat([len(alone) for _, _, alone in rows], sizes))
        entries = pa.StructArray.from_arrays([pa.array(np.concatenate([key for key, _, _ in rows])),
                                              pa.array(np.concatenate([place for _, place, _ in rows])), alone],
                                             fields=list(kind.value_type))
        return _lists(entries, sizes)

    grouped = shared.groupBy("node").agg(F.collect_set(F.struct("n", "key")).alias("found")).join(nodes, "node")
    firsts = grouped.select("node", "size", first("found", "size", "early", "middle").alias("first"))
    return firsts.select("node", "size", F.explode("first").alias("f")) \
        .select("f.key", "node", "size", "f.place", "f.alone")


def _promising(percent: int):
    """Length and position filters for two nodes that share a first n-gram.

    The columns of the second node end in 2.  N-grams that only one node has
    all count towards the difference of the two sets.  That is known only for
    the classes that both nodes bring: of the others, one node may have
    n-grams that it left out.
    """
    both = F.least(F.size("alone"), F.size("alone2"))
    apart = F.element_at("alone", both) + F.element_at("alone2", both)
    least = F.col("size") + F.col("size2")
    most = F.least("place", "place2") + F.least(F.col("size") - F.col("place"), F.col("size2") - F.col("place2"))
    return ((F.least("size", "size2") * 100 >= F.greatest("size", "size2") * percent)
            & (most * (100 + percent) >= least * percent)
            & (apart * (100 + percent) <= least * (100 - percent)))


def _close_bins(a: str, b: str, total, percent: int):
    """Distribution filter: the bins of two sets differ by no more than the sets do."""
    apart = F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0), lambda t, x: t + x)
    return apart * (100 + percent) <= total * (100 - percent)


def _verified(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes that are similar enough, each checked once."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("size").alias(f"{name}_size"),
                                     F.col("bins").alias(f"{name}_bins"))
    pairs = materialize(pairs.distinct().join(side("a"), "a").join(side("b"), "b").filter(
        _close_bins("a_bins", "b_bins", F.col("a_size") + F.col("b_size"), percent)).select("a", "b"))

    @F.arrow_udf("binary")
    def whole_set(values: pa.Array) -> pa.Array:
        return pa.array([ngram_set(v, n).tobytes() for v in utf8(values)], pa.binary())

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        def check(a: bytes, b: bytes) -> bool:
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = np.sort(np.concatenate([a, b]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            return common * 100 >= (len(both) - common) * percent
        return pa.array([check(a.as_py(), b.as_py()) for a, b in zip(left, right)], pa.bool_())

    ends = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    chosen = ends.join(nodes.select("node", "doc_id"), "node")
    sets = materialize(join_checked(texts, materialize(chosen), ["doc_id"]).select("node", whole_set("text").alias("s")))
    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("s").alias("a_set")), "a") \
        .join(sets.select(F.col("node").alias("b"), F.col("s").alias("b_set")), "b")
    return materialize(joined.filter(similar("a_set", "b_set")).select("a", "b"))


def ngram_components(df: DataFrame, n: int = 4, percent: int = 85, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (the size of its
    set) and ``component_id``, the smallest document id that links reach.  A
    NULL text or one without words has an empty set and is linked with
    nothing.  N-grams are compared by 64-bit hashes.
    """
    with small_batches(df.sparkSession):
        return _components(df.select(df[f"`{doc_id}`"].alias("doc_id"), df[f"`{text}`"].alias("text")), n, percent)


def _components(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The links and components of ``texts``, with no Python left to run in the result."""
    spark = texts.sparkSession
    path = scratch_path(spark, "ngram-sets")
    _describe(texts, n, percent, frequent_ngrams(texts.select("text"), n)).write.parquet(path)
    docs = spark.read.parquet(path)
    nodes = materialize(docs.filter("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("size").alias("size"), F.max("early").alias("early"),
        F.max("middle").alias("middle"), F.first("bins", ignorenulls=True).alias("bins")))
    keys = docs.select("node", F.explode("keys").alias("key"))
    counts = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    firsts = materialize(_first_keys(keys.join(counts, "key"), nodes, percent))

    # Compare every node with a few leaders of each n-gram it shares: nodes with
    # few n-grams of their own are in the middle of their group.
    leader = lambda i: F.min(F.struct(F.floor(F.element_at("alone", -1) / (i + 1)), F.xxhash64("node", F.lit(i)),
                                      "node", "size", "place", "alone"))
    leaders = firsts.groupBy("key").agg(*[leader(i).alias(f"l{i}") for i in range(LEADERS)]) \
        .select("key", F.explode(F.array(*[f"l{i}" for i in range(LEADERS)])).alias("l")) \
        .select("key", F.col("l.node").alias("node2"), F.col("l.size").alias("size2"),
                F.col("l.place").alias("place2"), F.col("l.alone").alias("alone2")).distinct()
    pair = [F.least("node", "node2").alias("a"), F.greatest("node", "node2").alias("b")]
    stars = firsts.join(leaders, "key").filter("node <> node2").filter(_promising(percent)).select(*pair)
    links = _verified(stars, texts, nodes, n, percent)

    # Then compare the nodes that are still in different components.
    roots = connected_components(links)
    placed = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                     F.mode("root").alias("main")).filter("low <> high").select("key", "main")
    placed = materialize(placed.join(main, "key").join(nodes.select("node", "bins"), "node"))
    other = placed.filter("root <> main").select(
        "key", *[F.col(c).alias(f"{c}2") for c in ("node", "size", "place", "alone", "bins", "root")])
    across = placed.join(other, "key").filter("root <> root2").filter(_promising(percent)).filter(
        _close_bins("bins", "bins2", F.col("size") + F.col("size2"), percent)).select(*pair)
    links = links.union(_verified(across.join(stars, ["a", "b"], "left_anti"), texts, nodes, n, percent))

    ids = nodes.select("node", "doc_id")
    by_id = links.join(ids.toDF("a", "a_id"), "a").join(ids.toDF("b", "b_id"), "b")
    roots = connected_components(by_id.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    groups = ids.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "node", F.coalesce("root", "doc_id").alias("root"))
    return docs.select("doc_id", "size", "node").join(groups, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id"))
