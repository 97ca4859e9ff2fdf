"""Toxicity of documents and the sentences that cause it, from document labels.

Labels say only that something in a document is toxic, not what.  Each
sentence gets its own probability from its words, and a document is toxic if
at least one sentence is: one minus the product of the sentences' chances of
being clean (noisy-or).  Training on document labels through that formula
teaches the sentence scores.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from correspond.llm.texts import WordTable, ddl, with_fields, worker_state

BUCKETS = 1 << 18
STEMS = (4, 5, 6)    # bytes
WIDTH = len(STEMS) + 1
MIN_DEVIATION = 4.0  # standard deviations from the share of toxic documents
EDGES = re.compile(r"^\W+|\W+$")
SENTENCE_END = re.compile(r"[.!?]\W*$")


def word_buckets(word: str) -> list[int]:
    """Hashed features of a word without the punctuation around it; 0 for none.

    Besides the word these are its first letters, which inflected forms share.
    """
    core = EDGES.sub("", word).encode("utf-8", "replace")
    return [1 + zlib.crc32(core[:n], n) % (BUCKETS - 1) if len(core) >= n else 0 for n in STEMS] + \
        [1 + zlib.crc32(core) % (BUCKETS - 1) if core else 0]


def ends_sentence(word: str) -> bool:
    return bool(SENTENCE_END.search(word))


def sentence_starts(ends: np.ndarray) -> np.ndarray:
    """First words of the sentences, given whether each word ends one."""
    return np.concatenate([[0], np.flatnonzero(ends[:-1]) + 1]) if len(ends) else np.zeros(0, int)


class ToxicityModel:
    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def word_values(self, words: list[str]) -> np.ndarray:
        """For every word its weight and whether it ends a sentence."""
        return np.column_stack([self.weights[np.array([word_buckets(w) for w in words])].sum(axis=1),
                                [ends_sentence(w) for w in words]])


def train_toxicity(df: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", max_rows: int = 2_500, epochs: int = 150) -> ToxicityModel:
    """Fit sentence scores to document labels on about ``max_rows`` labelled texts.

    The sample is picked by a hash of the document id, half of it from either
    label where there are enough.  Rows without a label, an id or a text teach
    nothing; without any the model scores every text the same.
    """
    marked = labels.select(labels[f"`{doc_id}`"].alias("id"), labels[f"`{label}`"].alias("y")) \
        .dropna().groupBy("id").agg(F.max("y").alias("y"))
    sizes = {r["y"]: r["count"] for r in marked.groupBy("y").count().collect()}
    kept = F.lit(False)
    for value, n in sizes.items():
        chance = min(1.0, max_rows / 2 / n)
        kept = kept | ((F.col("y") == value) & (F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < chance * (1 << 20)))
    texts = df.select(df[f"`{doc_id}`"].alias("id"), df[f"`{text}`"].alias("text"))
    # About max_rows small rows, so every task can hold them.
    rows = texts.join(F.broadcast(marked.filter(kept)), "id").dropna()

    @F.arrow_udf("struct<word:array<int>,first:array<int>>")
    def features(values: pa.Array) -> pa.Array:
        table = WordTable(lambda words: np.array([[*word_buckets(w), ends_sentence(w)] for w in words]), WIDTH + 1)
        out = []
        for value in values:
            known, _ = table.lookup([value.as_py().lower().split()])
            out.append({"word": known[:, :WIDTH].astype(np.int32).ravel(),
                        "first": sentence_starts(known[:, WIDTH]).astype(np.int32)})
        return pa.array(out, pa.struct([("word", pa.list_(pa.int32())), ("first", pa.list_(pa.int32()))]))

    data = rows.select("y", features("text").alias("f")).select("y", "f.*").toArrow()
    return _fit(data["y"].to_numpy().astype(float), data["word"].combine_chunks(),
                data["first"].combine_chunks(), epochs)


def _fit(y: np.ndarray, words: pa.ListArray, firsts: pa.ListArray, epochs: int) -> ToxicityModel:
    """Gradient descent with step sizes that shrink per weight."""
    weights, bias = np.zeros(BUCKETS), -6.0
    if not len(y):
        return ToxicityModel(weights, bias)
    n_words, n_sentences = (np.diff(x.offsets.to_numpy()) for x in (words, firsts))
    word = words.flatten().to_numpy()
    doc_of_sentence = np.repeat(np.arange(len(y)), n_sentences)
    first = firsts.flatten().to_numpy() * WIDTH + (n_words.cumsum() - n_words)[doc_of_sentence]
    sentence_of_word = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(word))))
    # A word counts once per sentence.  Only words whose documents are clearly
    # more often toxic, or more often clean, than others can teach anything.
    pairs = np.unique(sentence_of_word * BUCKETS + word)
    sentence, word = pairs // BUCKETS, pairs % BUCKETS
    in_docs = np.unique(doc_of_sentence[sentence] * BUCKETS + word)
    docs = np.bincount(in_docs % BUCKETS, minlength=BUCKETS)
    toxic = np.bincount(in_docs % BUCKETS, y[in_docs // BUCKETS], BUCKETS)
    share = y.mean()
    telling = np.abs(toxic - docs * share) >= MIN_DEVIATION * np.sqrt(docs * share * (1 - share) + 1)
    known = telling[word] & (word > 0)
    sentence, word = sentence[known], word[known]
    squares, bias_square = np.full(BUCKETS, 1e-6), 1e-6
    for _ in range(epochs):
        score = bias + np.bincount(sentence, weights[word], len(first))
        clean = -np.logaddexp(0, score)  # log of a sentence's chance of being clean
        all_clean = np.minimum(np.bincount(doc_of_sentence, clean, len(y)), -1e-9)
        pull = np.where(y > 0, np.exp(all_clean) / -np.expm1(all_clean), -1.0)
        step = pull[doc_of_sentence] * -np.expm1(clean)
        slope = (np.bincount(word, step[sentence], BUCKETS) - 0.1 * weights) / len(y)
        squares += slope ** 2
        weights += slope / np.sqrt(squares)
        slope = step.sum() / len(y)
        bias_square += slope ** 2
        bias += 0.2 * slope / np.sqrt(bias_square)
    return ToxicityModel(weights, float(bias))


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``toxic_sentences``.

    ``toxic_sentences`` lists the sentences that are more likely toxic than
    not, as first word, end word and score; words are what white space
    separates.  NULL and empty texts have no sentence and score 0.  Existing
    columns of these names are replaced.
    """
    sentence = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    kind = pa.struct([("score", pa.float64()), ("predicted", pa.int32()),
                      ("toxic_sentences", pa.list_(sentence))])
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(ddl(kind))
    def score(values: pa.Array) -> pa.Array:
        table = _word_table(shared.value)
        return pa.array([_score(shared.value, table, value.as_py() or "") for value in values], kind)

    return with_fields(df, score(df[f"`{text}`"]), [f.name for f in kind])


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The toxicity of every text, from 0 to 1."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        table = _word_table(shared.value)
        return pa.array([_score(shared.value, table, value.as_py() or "")["score"] for value in values], pa.float64())

    return score(text)


def _word_table(model: ToxicityModel) -> WordTable:
    return worker_state(model, lambda: WordTable(model.word_values, 2))


def _score(model: ToxicityModel, table: WordTable, text: str) -> dict:
    values, _ = table.lookup([text.lower().split()])
    if not len(values):
        return {"score": 0.0, "predicted": 0, "toxic_sentences": []}
    first = sentence_starts(values[:, 1])
    chance = 1 / (1 + np.exp(-np.clip(model.bias + np.add.reduceat(values[:, 0], first), -500, 500)))
    total = float(-np.expm1(np.log1p(-np.minimum(chance, 1 - 1e-12)).sum()))
    ends = np.append(first[1:], len(values))
    return {"score": total, "predicted": int(total >= 0.5),
            "toxic_sentences": [{"first": int(first[i]), "end": int(ends[i]), "score": float(chance[i])}
                                for i in np.flatnonzero(chance >= 0.5)]}
