"""Finding credentials in texts.

One pass of an Aho-Corasick automaton over the text finds the keywords that
credentials start with.  A regular expression is then tried only at those
places, anchored there.  Tokens that carry a checksum are reported only when
it is right.
"""

from __future__ import annotations

import itertools
import re
import string
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from correspond.llm.texts import per_text, with_fields

ASSIGN_WORDS = ["password", "passwd", "secret", "token", "apikey", "api_key"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# Hosting-service tokens: a prefix, 30 random characters and 6 that hold their CRC-32.
CHECKED_PREFIXES = ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"]
CHECKED = re.compile(r"[a-z]{3}_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
KINDS = ["assign", "access", "hex", "checked"]
HEX_START = 4  # a run of hexadecimal digits is found by its first few characters
LOWER_ASCII = {ord(c): c.lower() for c in string.ascii_uppercase}

_automata: list[tuple] = []


def _automaton_pair() -> tuple:
    """Automata for keywords in any letter case and for those in exact case."""
    if not _automata:
        any_case, exact = ahocorasick.Automaton(), ahocorasick.Automaton()
        for word in ASSIGN_WORDS:
            any_case.add_word(word, ("assign", len(word)))
        exact.add_word("AKIA", ("access", 4))
        for prefix in CHECKED_PREFIXES:
            exact.add_word(prefix, ("checked", len(prefix)))
        for digits in itertools.product("0123456789abcdef", repeat=HEX_START):
            exact.add_word("".join(digits), ("hex", HEX_START))
        any_case.make_automaton()
        exact.make_automaton()
        _automata.append((any_case, exact))
    return _automata[0]


def base62_checksum(body: str) -> str:
    """The CRC-32 of ``body`` in six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _accept(kind: str, text: str, start: int) -> tuple[int, bool] | None:
    """Where a match of ``kind`` at ``start`` ends and whether it is a credential."""
    if kind == "assign":
        found = ASSIGN.match(text, start)
        return found and (found.end(), len(found[2]) >= 8)
    if kind == "access":
        found = ACCESS.match(text, start)
        return found and (found.end(), found.end() - start >= 16)
    if kind == "hex":
        found = HEX.match(text, start)
        return found.end(), found.end() - start >= 32
    found = CHECKED.match(text, start)
    return found and (found.end(), base62_checksum(found[1]) == found[2])


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every credential, by start, then kind.

    Offsets count characters.  Matches of one kind never overlap: each search
    goes on where the last match ended, also when that match was too short to
    report.
    """
    any_case, exact = _automaton_pair()
    spans, ends = [], dict.fromkeys(KINDS, 0)
    for automaton, searched in ((any_case, text.translate(LOWER_ASCII)), (exact, text)):
        for last, (kind, length) in automaton.iter(searched):
            start = last - length + 1
            if start >= ends[kind] and (found := _accept(kind, text, start)):
                ends[kind] = found[0]
                if found[1]:
                    spans.append((start, found[0], kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (start, end, kind); NULL and empty texts have none."""
    kind = pa.struct([("secrets", pa.list_(pa.struct(
        [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))])

    def make():
        return lambda value: {"secrets": [dict(zip(("start", "end", "kind"), s))
                                          for s in secret_spans(value)]}
    return with_fields(df, per_text(df[f"`{text}`"], make, kind), ["secrets"])


def masked(text: str, mask: str = "[secret]") -> str:
    """The text with every credential replaced; overlapping ones by one mask."""
    parts, at = [], 0
    for start, end, _ in secret_spans(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace every credential in the text column; a NULL text stays NULL."""
    column = df[f"`{text}`"]
    clean = F.when(column.isNotNull(), per_text(column, lambda: masked, pa.string()))
    return df.withColumn(text, clean)
