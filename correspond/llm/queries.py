"""Ready-made jobs over a folder of tables, one for each operator.

Every job takes the session and the folder that holds ``documents.parquet``,
``embeddings.parquet``, ``pages.parquet``, ``benchmark.parquet`` and
``labels.parquet``, works on all rows and whole texts, and returns one row for
each input row with ids and digests that are easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from correspond.llm import (bytepair, contamination, language, manifest, neighbours, ngramjoin, records, secretscan, tokencount,
                            topscores, toxicity, urlfilter, whitening, wordtokens)
from correspond.session import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SEQUENCE_END = 1
# Hosts with all their subdomains, and the beginning of the path.
URL_RULES = """VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
                      ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links between sets of four-word n-grams that agree to 85 %."""
    return ngramjoin.ngram_components(_table(spark, folder, "documents"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as record files of token ids; return their index as read back."""
    path, tokenizer = scratch_path(spark, "token-records"), wordtokens.tokenizer_file(WORD_TOKENIZER)
    records.write_sequences(_table(spark, folder, "documents"), f"{path}/records", tokenizer, SEQUENCE_END)
    index = records.index_sequences(spark, f"{path}/records", f"{path}/index")
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a third of the documents is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _fold("doc_id", 3) == 1)
    model = language.train_languages(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), "id % 50 = 0")


def byte_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into byte-pair ids and decode these again."""
    ranks = bytepair.read_ranks(BYTE_RANKS)
    docs = bytepair.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks,
                                 decoded="decoded")
    return docs.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so."""
    rules = spark.sql(URL_RULES).toDF("host", "path", "verdict")
    return urlfilter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and whether it exceeds a context of 2,048 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return tokencount.count_tokens(docs, wordtokens.tokenizer_file(WORD_TOKENIZER)).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; the labels of a fifth of the documents are held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").filter(_fold("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted",
                         F.size("toxic_sentences").alias("n_toxic_sentences"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    docs = secretscan.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return docs.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(places(F.filter("secrets", lambda s: s.kind != "checked")), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark, in windows of ten words."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the table's manifest, checked on a copy that lost line feeds.

    The copy differs in half of the documents, chosen by a checksum of the id:
    those that hold a line feed no longer lead to the root.
    """
    docs = _table(spark, folder, "documents")
    digest = lambda text: manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    copy = F.when(_fold("doc_id", 2) == 0, digest(F.replace("text", F.lit("\n"), F.lit(""))))
    proved = manifest.merkle_proofs(docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), copy.alias("copy")))
    folded = manifest.fold_path(F.coalesce("copy", "leaf"), F.col("path"))
    return proved.select("doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's first 32 whitened components, fitted on all vectors in steps of 1/64."""
    return whitening.whiten_vectors(_table(spark, folder, "embeddings"), 64, 32)


def vector_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector, in steps of 1/1024."""
    return topscores.top_scores(_table(spark, folder, "embeddings"), "id % 100 = 0", 10, 1024)
