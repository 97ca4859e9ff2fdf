"""Exact token counts of every prefix of a text, without encoding it again.

The count at the end of a word is the count at the end of the word before it
plus the word's own tokens.  One pass therefore stores the count at every
word end, and any later question (how long is the text, where must it be cut
to fit a budget) is a lookup in that table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from correspond.llm.texts import per_text, with_fields
from correspond.llm.wordtokens import WordTokens, word_tokens


def prefix_counts(tokens: WordTokens, text: str) -> np.ndarray:
    """Tokens up to the end of the text's first 0, 1, 2, ... words."""
    words = tokens.by_word(text)
    counts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) // 4, out=counts[1:])
    return counts


def count_tokens(df: DataFrame, tokenizer_json: str, text: str = "text", budget: int = 2048,
                 keep_prefixes: bool = False) -> DataFrame:
    """Add the token count of every text and the part of it that fits a budget.

    Adds ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than
    ``budget`` tokens) and ``fitting_words`` (leading words that fit the
    budget together); with ``keep_prefixes`` also ``prefix_tokens``, the count
    after each of the first 0, 1, 2, ... words.  A NULL or empty text has no
    bytes and no tokens.  Existing columns of these names are replaced.
    """
    fields = [("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_()),
              ("fitting_words", pa.int64())]
    if keep_prefixes:
        fields.append(("prefix_tokens", pa.list_(pa.int64())))

    def make():
        tokens = word_tokens(tokenizer_json)

        def count(value: str) -> dict:
            counts = prefix_counts(tokens, value)
            row = {"n_bytes": len(value.encode("utf-8", "replace")), "n_tokens": int(counts[-1]),
                   "over_limit": bool(counts[-1] > budget),
                   "fitting_words": int(np.searchsorted(counts, budget, side="right")) - 1}
            return row | ({"prefix_tokens": counts} if keep_prefixes else {})
        return count

    return with_fields(df, per_text(df[f"`{text}`"], make, pa.struct(fields)), [n for n, _ in fields])


def words_within(prefix_tokens: Column, budget: int) -> Column:
    """Leading words that fit ``budget`` tokens, from a stored ``prefix_tokens``."""
    return (F.size(F.filter(prefix_tokens, lambda n: n <= budget)) - 1).cast("long")
