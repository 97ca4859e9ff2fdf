"""Byte-level byte-pair encoding and decoding.

A text is split into words by the tokenizer's pattern.  Encoding a word starts
from its single bytes and merges, again and again, the neighbours whose union
has the lowest rank.  The words that a worker process hasn't met before are
merged side by side, one merge of each at a time, and then remembered; a text's
ids are those of its words, one after the other.  Decoding joins the byte
pieces that the ids stand for.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Callable
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from correspond.llm.texts import ddl, with_fields, worker_state

# The public split pattern of this family of tokenizers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER_SPACE = re.compile(r"[^\S \n]")
MAX_REMEMBERED = 200_000   # stretches of text that a worker process remembers
AT_ONCE = 500_000          # characters that are encoded in one go
LONG_WORD = 64             # words of more bytes are merged on their own
NO_MERGE = np.iinfo(np.int64).max


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: each token's bytes and its id."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: the lowest-ranked neighbours merge first, the leftmost of equals."""
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))  # where the piece that begins here ends; 0 once merged away
    before = list(range(-1, len(word) - 1))
    queue = [(ranks[word[i:i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i:i + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, start, end = heapq.heappop(queue)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two pieces has merged with another meanwhile
        ends[start], ends[middle] = end, 0
        if end < len(word):
            before[end] = start
            if (rank := ranks.get(word[start:ends[end]])) is not None:
                heapq.heappush(queue, (rank, start, ends[end]))
        if start and (rank := ranks.get(word[before[start]:end])) is not None:
            heapq.heappush(queue, (rank, before[start], end))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class Merges:
    """All pairs of tokens that merge into another, to look up many at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[token[:i]] << 32) | ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        self.of_bytes = self.of(np.repeat(self.single, 256), np.tile(self.single, 256))  # every pair of bytes

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has, as :func:`merge_word` finds them."""
        size = np.array([len(w) for w in words])
        content, word = np.frombuffer(b"".join(words), np.uint8), np.repeat(np.arange(len(words)), size)
        ids, pair = self.single[content], content[:-1].astype(np.int64) << 8 | content[1:]
        rank = np.append(np.where(word[1:] == word[:-1], self.of_bytes[pair], NO_MERGE), NO_MERGE)
        done = []
        while len(ids):
            best = np.minimum.reduceat(rank, np.cumsum(size) - size)
            going = np.repeat(best < NO_MERGE, size)
            if not going.all():
                done.append((ids[~going], word[~going]))
                ids, word, rank = ids[going], word[going], rank[going]
                size, best = size[best < NO_MERGE], best[best < NO_MERGE]
                if not len(ids):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, size))
            first = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])]
            ids[first] = best  # a token's id is its rank
            kept = np.ones(len(ids), bool)
            kept[first + 1] = False
            ids, word, rank, size = ids[kept], word[kept], rank[kept], size - 1
            first -= np.arange(len(first))
            for left in (first, first[first > 0] - 1):  # only the pairs with a merged token are new
                right = np.minimum(left + 1, len(ids) - 1)
                together = (word[left] == word[right]) & (left < right)
                rank[left] = np.where(together, self.of(ids[left], ids[right]), NO_MERGE)
        ids, word = (np.concatenate(c) for c in zip(*done))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


def is_regular(text: str) -> bool:
    """Whether all white space is single spaces, or line feeds, between words.

    Such a text can be cut before every space without changing how it is split.
    """
    return not ("  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " "
                or "\0" in text or OTHER_SPACE.search(text))


class TextIds:
    """Encodes texts, remembering the ids of every stretch between two spaces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.merges, self.split = ranks, Merges(ranks), regex.compile(SPLIT).findall
        self._forget()

    def _forget(self) -> None:
        self.known = defaultdict(count().__next__)  # numbers a stretch when it is first looked up
        self.ids = np.zeros(0, np.uint32)
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where a stretch's ids are

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each has."""
        words = list(map(str.encode, words))
        ids, size = np.array([self.ranks.get(w, -1) for w in words], np.int64), np.ones(len(words), np.int64)
        apart = np.flatnonzero(ids < 0).tolist()
        if not apart:
            return ids, size
        long = {i: merge_word(words[i], self.ranks) for i in apart if len(words[i]) > LONG_WORD}
        apart = [i for i in apart if i not in long]
        merged = np.zeros(0, np.int64)
        if apart:
            merged, size[apart] = self.merges.merge([words[i] for i in apart])
        size[list(long)] = list(map(len, long.values()))
        short = np.zeros(len(words), bool)
        short[apart] = True
        ids, first = np.repeat(ids, size), np.cumsum(size) - size
        ids[np.repeat(short, size)] = merged
        for i, piece in long.items():
            ids[first[i]:first[i] + len(piece)] = piece
        return ids, size

    def _learn(self, stretches: list[str]) -> None:
        plain = np.array([s[:1] == " " and s[1:2].strip() != "" for s in stretches])
        words = self.split("".join([s for s, joined in zip(stretches, plain) if joined]))  # a space begins each stretch
        counts = np.diff(np.append(np.flatnonzero([w[0] == " " for w in words]), len(words)))
        other = [self.split(s) for s, joined in zip(stretches, plain) if not joined]
        ids, size = self._word_ids(words + [w for o in other for w in o])
        ends = np.append(0, np.cumsum(size))[np.append(0, np.cumsum([*counts, *map(len, other)])).astype(np.int64)]
        order = np.append(np.flatnonzero(plain), np.flatnonzero(~plain))
        first, size = np.zeros((2, len(stretches)), np.int64)
        first[order], size[order] = ends[:-1] + len(self.ids), np.diff(ends)
        self.ids = np.append(self.ids, ids.astype(np.uint32))
        self.first, self.size = np.append(self.first, first), np.append(self.size, size)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        if len(self.known) > MAX_REMEMBERED:
            self._forget()
        parts = [t.replace(" ", "\0 ").split("\0") if is_regular(t) else self.split(t) for t in texts]
        counts, before = np.append(0, np.array(list(map(len, parts)), np.int64)), len(self.known)
        every = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64, counts.sum())
        if len(self.known) > before:
            self._learn(list(islice(reversed(self.known), len(self.known) - before))[::-1])
        size = self.size[every]
        ends = np.append(0, np.cumsum(size))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.first[every] - ends[:-1], size)].astype("<u4")
        cuts = ends[np.cumsum(counts)]
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def decoder(ranks: dict[bytes, int]) -> Callable[[bytes], bytes]:
    """A function that gives the bytes that ids stand for."""
    tokens = np.full(max(ranks.values(), default=0) + 1, None, object)
    tokens[list(ranks.values())] = list(ranks)
    return lambda ids: b"".join(tokens[np.frombuffer(ids, "<u4")].tolist())


class TextCoder:
    """Encodes texts and decodes ids with one set of tokens in memory."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encode, self.decode = TextIds(ranks).encode, decoder(ranks)


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text", decoded: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of every text as little-endian 32-bit integers.

    A NULL or empty text has no ids.  Existing columns of the same names are replaced.
    ``decoded`` names a column for the bytes that the ids decode to.  They are those
    of :func:`decode_ids`, for which Spark would encode every text a second time.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    names = ["ids", decoded] if decoded else ["ids"]

    @F.arrow_udf(ddl(pa.struct([(name, pa.binary()) for name in names])))
    def encode(values: pa.Array) -> pa.Array:
        coder, made, held, length = worker_state(shared.value, lambda: TextCoder(shared.value)), [], [], 0

        def finish() -> None:
            ids = coder.encode(held)
            columns = [ids, list(map(coder.decode, ids))] if decoded else [ids]
            made.append(pa.StructArray.from_arrays([pa.array(c, pa.binary()) for c in columns], names))

        for value in values:
            held.append(value.as_py() or "")
            length += len(held[-1])
            if length > AT_ONCE:
                finish()
                held, length = [], 0
        finish()
        return pa.concat_arrays(made)

    return with_fields(df, encode(df[f"`{text}`"]), names)


def decode_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that ``ids`` (little-endian 32-bit integers) stand for."""
    bytes_of = decoder(ranks)

    @F.arrow_udf("binary")
    def decode(values: pa.Array) -> pa.Array:
        return pa.array([None if v.as_py() is None else bytes_of(v.as_buffer()) for v in values], pa.binary())

    return decode(ids)
