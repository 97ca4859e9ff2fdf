"""Language identification down to spans of mixed-language texts.

Each word is scored for every language by the character n-grams that the
language's texts use.  The word's script first rules out languages that don't
write in it.  A Viterbi pass then labels the words of a text so that their
scores are as high as possible when every change of language costs a penalty.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from correspond.llm.texts import WordTable, ddl, with_fields, worker_state

# First code points of the ranges that tell scripts apart; letters before the
# first one and between ranges of one script belong to the script named last.
SCRIPTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
           (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"),
           (0x0E00, "thai"), (0x0E80, "other"), (0x1100, "hangul"), (0x1200, "other"),
           (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
           (0x3130, "hangul"), (0x3190, "other"), (0x3400, "han"), (0xA000, "other"),
           (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other")]
SCRIPT_STARTS = [s for s, _ in SCRIPTS]
SECOND_SCRIPT = chr(SCRIPT_STARTS[1])
WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 16
UNKNOWN = "und"


def script_of(word: str) -> str:
    if word[0] < SECOND_SCRIPT:
        return SCRIPTS[0][1]
    return SCRIPTS[bisect_right(SCRIPT_STARTS, ord(word[0])) - 1][1]


def ngram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of 1 to 4 bytes of all words and their borders.

    Returns the number of the word that each n-gram belongs to, and its bucket.
    """
    data = np.frombuffer(f" {' '.join(words)} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    border = data == 32
    word = np.cumsum(border) - 1  # a space belongs to the word after it
    owners, buckets = [], []
    total = np.zeros(len(data), np.uint32)
    inside = np.ones(len(data), bool)
    for n in range(1, 5):
        last = data[n - 1:]
        total, inside = total[:len(last)] * np.uint32(0x01000193) + last + np.uint32(n), inside[:len(last)]
        if n > 2:
            inside = inside & ~border[n - 2:len(border) - 1]  # a border can only be at either end
        kept = inside & ~(border[:len(last)] & (last == 32))
        owners.append(word[:len(last)][kept])
        buckets.append((total[kept] ^ (total[kept] >> np.uint32(15))) % BUCKETS)
    return np.concatenate(owners), np.concatenate(buckets).astype(np.int64)


def train_languages(df: DataFrame, text: str = "text", lang: str = "lang",
                    max_rows: int = 6_000) -> "LanguageModel":
    """Learn every language of ``lang`` from a sample of about ``max_rows`` texts.

    Rows without a text or a language teach nothing.  The sample is shared out
    evenly over the languages and picked by a hash of the text.
    """
    rows = df.select(df[f"`{lang}`"].alias("lang"), df[f"`{text}`"].alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = max_rows / max(1, len(sizes))
    chance = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, share / n))]) \
        if sizes else F.lit(None)
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < chance[F.col("lang")] * (1 << 20)) \
        if sizes else rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for name, value in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                words.setdefault(name, Counter()).update(WORD.findall(value.lower()))
        rows = []
        for name, found in words.items():
            times = np.fromiter(found.values(), np.int64, len(found))
            owner, bucket = ngram_buckets(list(found))
            seen = np.bincount(bucket, times[owner], BUCKETS).astype(np.int64) if found else np.zeros(1, int)
            rows += [(name, "", b, int(seen[b])) for b in np.flatnonzero(seen).tolist()]
            scripts = Counter()
            for word, n in found.items():
                scripts[script_of(word)] += n
            rows += [(name, script, -1, n) for script, n in scripts.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             ["lang", "script", "bucket", "n"])

    # At most one row per language and bucket or script, however large the sample.
    counts = sample.mapInArrow(count, "lang string, script string, bucket long, n long") \
        .groupBy("lang", "script", "bucket").agg(F.sum("n").alias("n")).collect()
    return LanguageModel(sorted({r["lang"] for r in counts}), counts)


class LanguageModel:
    def __init__(self, languages: list[str], counts: list):
        self.languages = languages
        number = {name: i for i, name in enumerate(languages)}
        seen = np.full((BUCKETS, len(languages)), 0.5)
        written: dict[str, np.ndarray] = {}
        for r in counts:
            if r["bucket"] >= 0:
                seen[r["bucket"], number[r["lang"]]] += r["n"]
            else:
                written.setdefault(r["script"], np.zeros(len(languages)))[number[r["lang"]]] = r["n"]
        self.scores = np.log(seen / seen.sum(axis=0)).astype(np.float32) if languages else seen
        total = sum(written.values()) if written else 0
        # A language is a candidate for a script that a hundredth of its words use.
        excluded = {s: np.where(n >= 0.01 * total, 0.0, -1e6) for s, n in written.items()}
        self.excluded = {s: x for s, x in excluded.items() if x.any() and not x.all()}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """For every word its letters, then its score for every language."""
        owner, bucket = ngram_buckets(words)
        found = np.bincount(owner, minlength=len(words))
        letters = np.array([len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in words], float)
        scores = np.stack([np.bincount(owner, column[bucket], len(words)) for column in self.scores.T], axis=1) \
            if self.languages else np.zeros((len(words), 0))
        scores *= (np.minimum(letters, 12) / found)[:, None]
        for i, word in enumerate(words):
            excluded = self.excluded.get(script_of(word)) if self.excluded else None
            if excluded is not None:
                scores[i] += excluded
        return np.column_stack([letters, scores])


def viterbi(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word; all texts advance together, a word a step.

    ``scores`` holds the words of all texts one text after the other; text i
    begins at ``starts[i]`` and has ``lengths[i]`` words.
    """
    n_labels = scores.shape[1]
    back = np.zeros(scores.shape, np.uint8 if n_labels <= 256 else np.uint16)
    labels = np.zeros(len(scores), back.dtype)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    running = np.searchsorted(-lengths, -np.arange(longest), side="left")  # texts with more than t words
    best = np.zeros((len(starts), n_labels))
    own = np.arange(n_labels)
    for t in range(longest):
        n = running[t]
        at, now = starts[:n] + t, best[:n]
        leader = now.argmax(axis=1)
        switched = now[np.arange(n), leader][:, None] - penalty
        stay = now >= switched
        back[at] = np.where(stay, own, leader[:, None])
        best[:n] = np.where(stay, now, switched) + scores[at]
    label = best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        labels[at] = label[:n]
        label[:n] = back[at, label[:n]]
    return labels


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text",
                       penalty: float = 12.0) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` for every text.

    ``lang_spans`` lists runs of words in one language as first word, end word
    and language; ``lang_pred`` is the language of most letters and ``score``
    their share.  A text that is NULL or has no letter is ``und`` with score 0
    and no spans, and so is every text if the model knows no language.
    """
    span = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("lang_spans", pa.list_(span))])
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(ddl(kind))
    def label(values: pa.Array) -> pa.Array:
        known, rows = _word_table(shared.value), []
        for at in range(0, len(values), 2000):
            rows += _label(shared.value, known, values[at:at + 2000].to_pylist(), penalty)
        return pa.array(rows, kind)

    return with_fields(df, label(df[f"`{text}`"]), [f.name for f in kind])


def _word_table(model: LanguageModel) -> WordTable:
    return worker_state(model, lambda: WordTable(model.word_scores, len(model.languages) + 1))


def _label(model: LanguageModel, known: WordTable, texts: list, penalty: float) -> list[dict]:
    values, lengths = known.lookup([WORD.findall((value or "").lower()) for value in texts])
    ends = lengths.cumsum()
    names, letters = model.languages, values[:, 0]
    labels = viterbi(values[:, 1:], ends - lengths, lengths, penalty) if names else np.zeros(len(values), int)
    rows = []
    for start, end in zip(ends - lengths, ends):
        weight = np.bincount(labels[start:end], letters[start:end], max(1, len(names)))
        if not names or not weight.sum():
            rows.append({"lang_pred": UNKNOWN, "score": 0.0, "lang_spans": []})
            continue
        cuts = [0, *(np.flatnonzero(np.diff(labels[start:end])) + 1).tolist(), int(end - start)]
        rows.append({"lang_pred": names[int(weight.argmax())], "score": float(weight.max() / weight.sum()),
                     "lang_spans": [{"first": a, "end": b, "lang": names[labels[start + a]]}
                                    for a, b in zip(cuts, cuts[1:])]})
    return rows
