"""Exact URL filtering with a cascade of Bloom filters, without a join.

A rule is a host and a path prefix.  Every URL gives rise to a few keys: its
host's last labels together with the beginning of its path, in the shapes
that rules have.  The cascade answers exactly which of these keys are rules:
level 0 encodes the rules, level 1 the keys of the corpus that level 0
accepts wrongly, level 2 the rules that level 1 accepts, and so on until no
mistake is left.  A key is a rule if the first level that rejects it is an
odd one.  The filters are literals of the plan whose size follows the number
of rules, so the pages themselves are never moved.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from correspond.functions.persist import materialize

WORD = 64


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    """The URL without its scheme; empty for NULL and where there is no ``://``."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


class Level:
    """A Bloom filter held as an array of 64-bit words."""

    def __init__(self, keys: DataFrame, count: int, rate: float, number: int):
        self.hashes = max(1, round(math.log2(1 / rate)))
        self.bits = max(WORD, math.ceil(count * self.hashes / math.log(2)))
        self.number = number
        places = keys.select(F.explode(F.array(*[self._place("key", i) for i in range(self.hashes)])).alias("p"))
        words = {r.w: r.b for r in places.groupBy(F.shiftright("p", 6).alias("w")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(p % {WORD} as int))")).alias("b")).collect()}
        text = ",".join(str(words.get(i, 0)) for i in range(self.bits // WORD + 1))
        self.words = F.split(F.lit(text), ",").cast("array<bigint>")

    def _place(self, key: str | Column, i: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self.number), F.lit(i)), F.lit(self.bits))

    def accepts(self, key: str | Column) -> Column:
        def bit(i: int) -> Column:
            place = self._place(key, i)
            word = F.get(self.words, F.shiftright(place, 6).cast("int"))
            return F.getbit(word, (place % WORD).cast("int")) == 1
        return reduce(lambda a, b: a & b, [bit(i) for i in range(self.hashes)])


class Cascade:
    """Exact membership in ``listed`` for every key of ``universe``.

    Both have one column ``key`` of distinct strings, the universe including
    the listed keys.  The filters become literals of the plan, so a list of
    more than ``max_listed`` keys is refused.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, max_listed: int = 5_000_000,
                 max_levels: int = 40):
        n_listed = listed.count()
        if n_listed > max_listed:
            raise ValueError(f"{n_listed} listed keys are too many for filters held in the plan")
        others = universe.join(F.broadcast(listed), "key", "left_anti")
        n_others = max(1, others.agg(F.approx_count_distinct("key")).first()[0])
        # This rate leaves about as many false positives as there are listed
        # keys, which keeps every level's size in proportion to the list.
        rate = min(0.5, n_listed / (math.sqrt(2) * n_others))
        self.levels: list[Level] = []
        inside, outside, count = listed, others, n_listed
        while count and len(self.levels) < max_levels:
            level = Level(inside, count, rate, len(self.levels))
            self.levels.append(level)
            mistakes = materialize(outside.filter(level.accepts("key")))
            inside, outside, count, rate = mistakes, inside, mistakes.count(), 0.5
        if count:
            raise RuntimeError("the filter cascade did not become exact")

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            answer = F.when(level.accepts(key), answer).otherwise(i % 2 == 1)
        return answer


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for every URL.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  A rule fits
    its host and all subdomains when the URL's path begins with the rule's;
    the longest fitting rule decides, and of two equal ones the verdict that
    sorts last.  URLs that no rule fits, NULL and those without ``://`` among
    them, get ``default`` and no rule.  Existing columns of these names are
    replaced.
    """
    taken = {"host", "path", "rule", "verdict"}
    kept = df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken],
                     url_host(df[f"`{url}`"]).alias("host"), url_path(df[f"`{url}`"]).alias("path"))
    rules = rules.dropna(subset=["host", "path", "verdict"])
    shapes = rules.select(F.size(F.split("host", "[.]")).alias("labels"),
                          F.length("path").alias("chars"), "verdict").distinct().collect()
    if not shapes:
        return kept.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    # A key is a verdict, a line feed and the text of a rule.
    key = lambda verdict, host, path: F.concat(verdict, F.lit("\n"), host, path)
    keys = F.array_distinct(F.array(*[
        key(F.lit(s.verdict), F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars))
        for s in shapes]))
    listed = rules.select(key(F.col("verdict"), F.col("host"), F.col("path")).alias("key")).distinct()
    universe = kept.select(F.explode(keys).alias("key")).distinct()
    cascade = Cascade(listed, universe)
    text = lambda k: F.substring_index(k, "\n", -1)
    fitting = F.transform(F.filter(keys, cascade.contains),
                          lambda k: F.struct(F.length(text(k)).alias("size"), k.alias("key")))
    best = F.array_max(fitting)["key"]
    return kept.withColumn("_best", best).select(
        *kept.columns, text(F.col("_best")).alias("rule"),
        F.coalesce(F.substring_index("_best", "\n", 1), F.lit(default)).alias("verdict"))


URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
parts AS (
    SELECT page_id, CASE WHEN strpos(url, '://') > 0
                         THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
    FROM pages),
split AS (
    SELECT page_id,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts),
fitting AS (
    SELECT s.page_id, r.host || r.path AS rule, r.verdict,
           row_number() OVER (PARTITION BY s.page_id
                              ORDER BY length(r.host || r.path) DESC, r.verdict DESC) AS place
    FROM split s JOIN rules r
      ON (s.host = r.host OR ends_with(s.host, '.' || r.host)) AND starts_with(s.path, r.path))
SELECT s.page_id, s.host, s.path, f.rule, coalesce(f.verdict, 'allow') AS verdict
FROM split s LEFT JOIN fitting f ON f.page_id = s.page_id AND f.place = 1
"""
