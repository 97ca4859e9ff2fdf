"""Landed header records: readers for batch and streaming jobs.

Header records land as files (Parquet, or JSON lines from a collector) with
the ``raw_headers`` schema; both readers declare it instead of inferring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from correspond.sources.tables import RAW_HEADERS_SCHEMA


def read_landed_headers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All landed header records under ``path``."""
    return spark.read.schema(RAW_HEADERS_SCHEMA).format(fmt).load(path)


def stream_landed_headers(spark: SparkSession, path: str, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None,
                          file_glob: str | None = None) -> DataFrame:
    """Header records as a file stream, in arrival (file modification) order."""
    reader = spark.readStream.schema(RAW_HEADERS_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(path)
