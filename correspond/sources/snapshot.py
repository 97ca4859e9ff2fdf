"""Pipe-delimited, backslash-escaped table dumps with a manifest.

Format: one record per row, fields in schema order joined by ``|``; inside a
value a backslash escapes ``|``, newline and backslash itself; NULL is an
empty field; no quoting.  Because an escaped newline continues a record on
the next physical line, the reader takes each part file whole and extracts
records with a regular expression instead of splitting lines, so part size
is capped on export (``max_records_per_file``).

Rows are range partitioned on ``message_id`` and sorted within parts, so the
parts in name order hold the rows in message id order.  The manifest lists
every part file; restoring reads exactly the files it names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# One record: escaped characters or runs of anything but backslash and newline,
# then an unescaped newline.  The possessive loops (``*+``) match long values
# without a stack frame per step, and runs take far fewer steps than characters.
_RECORD = r"((?:[^\\\n]+|\\[\s\S])*+)\n"
_FIELD = r"((?:[^\\|]+|\\[\s\S])*+)\|"
_TS_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _escape(c: Column) -> Column:
    return F.regexp_replace(c, r"([\\|\n])", r"\\$1")


def _field_text(df: DataFrame, field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        text = F.date_format(c, TIMESTAMP_TEXT)
    else:
        text = c.cast("string")
    return F.coalesce(_escape(text), F.lit(""))


def export_snapshot(df: DataFrame, path: str, order_by: str = "message_id",
                    parts: int | None = None, max_records_per_file: int = 200_000) -> list[str]:
    """Write ``df`` as dump parts under ``path/parts`` and a manifest; returns part paths."""
    spark = df.sparkSession
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    line = F.concat_ws("|", *[_field_text(df, f) for f in df.schema.fields]).alias("value")
    (df.repartitionByRange(n, F.col(order_by).asc_nulls_first())
       .sortWithinPartitions(F.col(order_by).asc_nulls_first())
       .select(line)
       .write.mode("errorifexists")
       .option("maxRecordsPerFile", max_records_per_file)
       .text(os.path.join(path, "parts")))
    # Only the paths are asked for, so this lists the parts without reading them.
    (spark.read.format("binaryFile").load(os.path.join(path, "parts"))
     .select(F.col("path").alias("url")).coalesce(1)
     .write.mode("errorifexists").json(os.path.join(path, "manifest")))
    return manifest_parts(spark, path)


def manifest_parts(spark: SparkSession, path: str) -> list[str]:
    """The part files a dump's manifest lists."""
    return sorted(r["url"] for r in spark.read.schema("url string")
                  .json(os.path.join(path, "manifest")).collect())


def read_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """One row per dumped record: ``fields`` array of unescaped texts."""
    whole = spark.read.text(files, wholetext=True)
    # The last record of a part may lack its newline; an empty record is
    # never a row (a row has at least one delimiter).
    found = F.regexp_extract_all(F.concat("value", F.lit("\n")), F.lit(_RECORD), 1)
    records = whole.select(F.explode(F.filter(found, lambda r: r != "")).alias("r"))
    raw_fields = F.regexp_extract_all(F.concat(F.col("r"), F.lit("|")), F.lit(_FIELD), 1)
    return records.select(F.transform(raw_fields, lambda f: F.regexp_replace(
        f, r"\\([\s\S])", "$1")).alias("fields"))


def _typed(text: Column, dtype: T.DataType, empty_as_null: bool) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.when(text.rlike(_TS_SHAPE), F.try_to_timestamp(
            text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))
    if isinstance(dtype, T.StringType):
        return F.when(text != "", text) if empty_as_null else text
    return F.when(text != "", text).try_cast(dtype)


def typed_rows(records: DataFrame, schema: T.StructType, skip: tuple[str, ...] = (),
               empty_as_null: bool = False) -> DataFrame:
    cols = []
    for i, f in enumerate(schema.fields):
        if f.name in skip:
            continue
        text = F.try_element_at(F.col("fields"), F.lit(i + 1))
        cols.append(_typed(text, f.dataType, empty_as_null).cast(f.dataType).alias(f.name))
    return records.select(*cols)


def read_snapshot(spark: SparkSession, files: list[str], schema: T.StructType,
                  skip: tuple[str, ...] = ("size_estimate",)) -> DataFrame:
    """Typed rows of dump files; bad or empty timestamps become NULL, text stays exact."""
    return typed_rows(read_records(spark, files), schema, skip=skip)


def restore_snapshot(spark: SparkSession, path: str, schema: T.StructType, target: str) -> DataFrame:
    """Append the rows of exactly the manifest's parts to ``target``; returns them.

    Empty text fields restore as NULL.  The returned rows are read from the
    files that this restore added, so the dump is parsed only once.
    """
    rows = typed_rows(read_records(spark, manifest_parts(spark, path)), schema,
                      empty_as_null=True)
    name = f"restored-{uuid.uuid4().hex}"
    rows.write.mode("append").option("mapreduce.output.basename", name).parquet(target)
    return spark.read.schema(rows.schema).option("pathGlobFilter", f"{name}-*").parquet(target)
