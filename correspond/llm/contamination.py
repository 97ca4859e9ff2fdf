"""Finding benchmark items that leaked into training texts.

The benchmark's windows of ``n`` consecutive words are a small table that
every task holds.  Each text is scanned window by window against it with
rolling hashes, and every hash hit is verified against the words themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from correspond.llm.texts import per_text, with_fields, worker_state

# Lower-cases A-Z, keeps a-z, 0-9 and everything outside ASCII, and turns the
# rest of ASCII into spaces.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else
                   b + 32 if chr(b).isupper() else 0x20 for b in range(256))
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22


def normalised_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


class BenchmarkWindows:
    """All windows of a benchmark, ready to be looked up from a text's words.

    ``items`` holds ``(item_id, text)`` pairs.  An item of fewer than ``n``
    words is one window of its own length; an item without words has none.
    """

    def __init__(self, items: list[tuple], n: int):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[tuple, set] = {}
        for item_id, text in items:
            words = normalised_words(text or "")
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            size = min(n, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                self.windows.setdefault(tuple(ids[i:i + size]), set()).add(item_id)
        self.filters = {}
        for size in {len(w) for w in self.windows}:
            rows = np.array([w for w in self.windows if len(w) == size], np.uint64)
            seen = np.zeros(1 << FILTER_BITS, bool)
            seen[self._hashes(rows.ravel(), size)[::size]] = True
            self.filters[size] = seen

    @staticmethod
    def _hashes(ids: np.ndarray, size: int) -> np.ndarray:
        """A hash of every run of ``size`` ids, short enough to index the filter."""
        total = np.zeros(len(ids) - size + 1, np.uint64)
        for i in range(size):
            total = total * MULTIPLIER + ids[i:len(ids) - size + 1 + i]
        return ((total ^ (total >> np.uint64(29))) * MULTIPLIER) >> np.uint64(64 - FILTER_BITS)

    def scan(self, text: str) -> tuple[np.ndarray, set]:
        """Which words of the text lie in a benchmark window, and the items found."""
        words = normalised_words(text)
        ids = np.fromiter(map(self.numbers.get, words, [0] * len(words)), np.uint64, len(words))
        hit, items = np.zeros(len(words), bool), set()
        for size, seen in self.filters.items():
            if len(ids) < size:
                continue
            for i in np.flatnonzero(seen[self._hashes(ids, size)]):
                found = self.windows.get(tuple(ids[i:i + size].tolist()))
                if found:
                    hit[i:i + size] = True
                    items |= found
        return hit, items


def benchmark_items(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                    max_bytes: int = 256_000_000) -> list[tuple]:
    """The benchmark's rows on the driver, after checking that they are few.

    Raises ValueError for more than ``max_bytes`` of text: split such a
    benchmark into several and scan for them one after the other.
    """
    rows = benchmark.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{text}`").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"a benchmark of {size} bytes is too large to hold in every task")
    return [(None if r.item is None else str(r.item), r.text) for r in rows.toLocalIterator()]


def _windows(items: Broadcast, n: int) -> BenchmarkWindows:
    """The worker process's windows of the broadcast items, built on first use."""
    return worker_state(items.value, lambda: BenchmarkWindows(items.value, n))


def find_contamination(df: DataFrame, benchmark: DataFrame, text: str = "text", n: int = 10) -> DataFrame:
    """Add what each text shares with a benchmark of ``item_id`` and ``text``.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence of a benchmark
    window), ``items`` (ids of the items whose windows occur, sorted as
    strings), ``hit_spans`` (runs of hit words as first and end word) and
    ``contaminated``.  NULL and empty texts have no words and no hits.  Items
    that share an id count as one; items without an id hit words but are not
    listed.  Existing columns of these names are replaced.
    """
    items = df.sparkSession.sparkContext.broadcast(benchmark_items(benchmark))
    fields = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
              ("hit_spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
              ("contaminated", pa.bool_())]

    def make():
        windows = _windows(items, n)

        def scan(value: str) -> dict:
            hit, found = windows.scan(value)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8)))
            return {"n_words": len(hit), "n_hit": int(hit.sum()), "items": sorted(found - {None}),
                    "hit_spans": [{"first": int(a), "end": int(b)}
                                  for a, b in zip(edges[::2], edges[1::2])],
                    "contaminated": bool(hit.any())}
        return scan
    return with_fields(df, per_text(df[f"`{text}`"], make, pa.struct(fields)), [f for f, _ in fields])


def drop_contaminated(df: DataFrame, benchmark: DataFrame, text: str = "text", n: int = 10) -> DataFrame:
    """The rows of ``df`` whose texts hold no benchmark window; NULL texts stay."""
    items = df.sparkSession.sparkContext.broadcast(benchmark_items(benchmark))
    leaks = per_text(df[f"`{text}`"],
                     lambda: lambda value: bool(_windows(items, n).scan(value)[0].any()), pa.bool_())
    return df.filter(~leaks)
