"""Running a Python function on every text of a column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_DDL = {pa.bool_(): "boolean", pa.int32(): "int", pa.int64(): "bigint", pa.float64(): "double",
        pa.string(): "string", pa.binary(): "binary"}


def ddl(kind: pa.DataType) -> str:
    """The Spark type that an Arrow type becomes."""
    if pa.types.is_list(kind):
        return f"array<{ddl(kind.value_type)}>"
    if pa.types.is_struct(kind):
        return "struct<" + ",".join(f"`{f.name}`:{ddl(f.type)}" for f in kind) + ">"
    return _DDL[kind]


def per_text(text: Column, make: Callable[[], Callable[[str], object]], kind: pa.DataType) -> Column:
    """A column holding ``make()(text)`` for every row; a NULL text counts as empty.

    ``make`` runs once per Arrow batch inside the task, so it can look up
    state that a worker process keeps, such as a loaded tokenizer.
    """
    @F.arrow_udf(ddl(kind))
    def run(values: pa.Array) -> pa.Array:
        compute = make()
        return pa.array([compute(value.as_py() or "") for value in values], kind)

    return run(text)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 2_500) -> Iterator[None]:
    """Hand at most so many rows at a time to Python in jobs run meanwhile.

    With whole texts in a batch, this bounds the memory of both the worker
    processes and the executors' buffers.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(key))
    spark.conf.set(key, min(rows, before) if before > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


_held: list = [None, None]


def worker_state(source, make: Callable[[], object]):
    """What ``make()`` built from ``source``, kept by the worker process.

    Only the state used last is kept, so operators that follow each other in
    a job don't add up their memory.
    """
    if _held[0] is not source:
        _held[:] = [None, None]
        _held[:] = [source, make()]
    return _held[1]


def with_fields(df, struct: Column, names: list[str]):
    """``df`` plus the named fields of a struct column.

    A field replaces an input column of the same name (letter case ignored),
    so a table may already carry such columns.
    """
    taken = {n.lower() for n in names}
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in taken]
    held = df.select(*kept, struct.alias("_made"))
    return held.select(*[F.col(f"`{c}`") for c in held.columns[:-1]],
                       *[F.col("_made")[n].alias(n) for n in names])


class WordTable(dict):
    """Numbers computed once per distinct word, for texts looked up in bulk.

    ``compute(words)`` gives a row of ``width`` numbers for each of many new
    words.  The table maps a word to its row.  It starts afresh between
    lookups once it has grown beyond ``limit`` words.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], width: int, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit
        self.rows, self.new = np.zeros((1024, width)), []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def lookup(self, texts: Iterable[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all words of several texts, and how many words each has."""
        if len(self) > self.limit:
            self.clear()
        numbers = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in texts]
        if self.new:
            while len(self) > len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            self.rows[len(self) - len(self.new):len(self)] = self.compute(self.new)
            self.new = []
        every = np.concatenate([np.zeros(0, np.int64), *numbers])
        return self.rows[every], np.array([len(n) for n in numbers], np.int64)
