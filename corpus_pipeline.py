"""From raw documents to token ids: the text pipeline, stage by stage.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of tables.  ``run`` applies them in order to the
folder's documents; every result is written to the shared work folder and read
back, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from correspond.functions.persist import materialize
from correspond.llm import bytepair, contamination, ngramjoin, secretscan, toxicity
from correspond.session import scratch_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic; the labelled ones teach the difference."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train_toxicity(docs, labels)
    return docs.filter(toxicity.toxicity_of(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with nearly the same five-word n-grams: the smallest id.

    Documents without words are in no group and stay.  A document without an id
    goes only if it is a copy, and stays only if no copy has an id.  Rows that
    repeat an id and its text are one document, of which one row stays.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = ngramjoin.ngram_components(keyed, n=5, percent=80, doc_id="row_key").groupBy("doc_id").agg(
        F.max("component_id").alias("component"), F.max("n_shingles").alias("size"), F.count("*").alias("n"))
    ids = keyed.select("row_key", "doc_id").distinct().withColumnRenamed("doc_id", "id")
    order = F.struct(F.col("id").isNull(), "id", "row_key", ((F.col("n") > 1) & (
        F.col("id").isNotNull() | (F.col("size") > 0))).alias("repeated"))
    first = materialize(groups.join(ids, F.col("doc_id") == F.col("row_key")).groupBy("component").agg(
        F.min(order).alias("first")).select("first.row_key", "first.repeated"))
    kept = keyed.join(first.filter("not repeated"), "row_key", "left_semi")
    repeated = first.filter("repeated")
    if not repeated.isEmpty():
        kept = kept.union(keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return kept.select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and ``n_chars`` counted anew."""
    return secretscan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's byte-pair ids, their number, and whether they decode to its text."""
    ranks = bytepair.read_ranks(BYTE_RANKS)
    encoded = bytepair.encode_texts(docs.select("doc_id", "text"), ranks, decoded="decoded")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "ids", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                          (F.col("decoded") == text).alias("round_trip"))


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("benchmark leaks", drop_leaked),
          ("secrets", hide_secrets), ("encoding", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents and return the last one's result."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
