"""Token sequences in binary record files that training loaders read by offset.

A record is framed as

    length of payload   unsigned 64-bit
    masked checksum     of those 8 bytes, unsigned 32-bit
    payload             document id (signed 64-bit), then the token ids
    masked checksum     of the payload, unsigned 32-bit
    line feed

all little-endian.  Ids take 2 bytes when every id of the tokenizer fits,
else 4.  The mask rotates a CRC-32 and adds a constant, so that a checksum
stored inside checked data doesn't confuse the check.  Files are written by
Spark's own text writer: it works on every file system Spark knows, and a
lost executor leaves no half-written file behind.  The offset index is a
separate Parquet table with one row per record, in file order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from correspond.llm.wordtokens import word_tokens

HEADER, HEADER_SIZE = "<QI", 12
FOOTER, FOOTER_SIZE = "<I", 4


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """The record of a payload, without the line feed that the writer adds."""
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack(FOOTER, masked_checksum(length)), payload,
                     struct.pack(FOOTER, masked_checksum(payload))])


def payload_at(content: memoryview, offset: int) -> memoryview:
    """The checked payload of the record that begins at ``offset``."""
    length, check = struct.unpack_from(HEADER, content, offset)
    if masked_checksum(content[offset:offset + 8]) != check:
        raise ValueError(f"damaged record length at byte {offset}")
    start = offset + HEADER_SIZE
    payload = content[start:start + length]
    if struct.pack(FOOTER, masked_checksum(payload)) != content[start + length:start + length + FOOTER_SIZE]:
        raise ValueError(f"damaged record at byte {offset}")
    return payload


def write_sequences(df: DataFrame, path: str, tokenizer_json: str, end_id: int, id_bytes: int = 2,
                    doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write one record each, in ascending document id.

    Each sequence ends with ``end_id``; a NULL or empty text is that id alone.
    Rows that share a document id all get a record.  ``path`` must be new.
    """
    rows = df.select(df[f"`{doc_id}`"].cast("long").alias("doc_id"), df[f"`{text}`"].alias("text"))
    # The texts are moved, not their ids, which take more room; the second key
    # spreads rows that share an id.
    ordered = (rows.repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, kind = word_tokens(tokenizer_json), f"<u{id_bytes}"
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([pa.array([
                    frame(struct.pack("<q", doc or 0) + np.frombuffer(
                        b"".join([*tokens.by_word(value or ""), end]), "<u4").astype(kind).tobytes())
                    for doc, value in zip(part[0].to_pylist(), part[1].to_pylist())], pa.binary())],
                    ["record"])

    ordered.mapInArrow(records, "record binary").select(F.col("record").cast("string")).write.text(path)


def index_sequences(spark: SparkSession, path: str, index_path: str, id_bytes: int = 2) -> DataFrame:
    """Read and check every record, write the offset index and return it.

    One row per record: ``file``, ``offset`` and ``n_bytes`` of the record,
    ``doc_id``, ``n_tokens``, ``ids_crc32`` (of the ids as 32-bit integers)
    and ``start``, the number of ids in all records before it.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, value in zip(batch[0], batch[1]):
                content, offset, rows, before = memoryview(value.as_buffer()).cast("B"), 0, [], 0
                while offset < len(content):
                    payload = payload_at(content, offset)
                    ids = np.frombuffer(payload[8:], f"<u{id_bytes}").astype("<u4")
                    size = HEADER_SIZE + len(payload) + FOOTER_SIZE + 1
                    rows.append((name.as_py(), offset, size, struct.unpack_from("<q", payload)[0],
                                 len(ids), zlib.crc32(ids), before))
                    offset, before = offset + size, before + len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in zip(*rows)],
                        ["file", "offset", "n_bytes", "doc_id", "n_tokens", "ids_crc32", "before"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    name = F.element_at(F.split("path", "/"), -1)
    index = files.select(name.alias("file"), "content").mapInArrow(
        scan, "file string, offset long, n_bytes long, doc_id long, n_tokens long, ids_crc32 long, "
              "before long")
    index.write.parquet(index_path)
    index = spark.read.parquet(index_path)
    # One row per file: the ids of the files before it, in file order.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    return index.join(F.broadcast(files), "file").select(
        "file", "offset", "n_bytes", "doc_id", (F.col("file_start") + F.col("before")).alias("start"),
        "n_tokens", "ids_crc32")


def read_sequences(spark: SparkSession, path: str, index: DataFrame, id_bytes: int = 2) -> DataFrame:
    """The ids of the records that ``index`` lists, as (doc_id, ids), in any order.

    Pass any selection of index rows, such as one training shard's shuffled
    sample; files that hold none of them are not read.
    """
    wanted = index.groupBy("file").agg(F.collect_list("offset").alias("offsets"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    chosen = files.withColumn("file", F.element_at(F.split("path", "/"), -1)).join(wanted, "file")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, offsets in zip(batch[0], batch[1]):
                content = memoryview(value.as_buffer()).cast("B")
                payloads = [payload_at(content, o) for o in offsets.as_py()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([struct.unpack_from("<q", p)[0] for p in payloads], pa.int64()),
                     pa.array([np.frombuffer(p[8:], f"<u{id_bytes}").astype(np.int64) for p in payloads],
                              pa.list_(pa.int64()))], ["doc_id", "ids"])

    return chosen.select("content", "offsets").mapInArrow(pick, "doc_id long, ids array<long>")
