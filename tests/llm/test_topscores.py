"""The exact search against a sort of all scores."""

from __future__ import annotations

import math

import numpy as np
import pytest

from correspond.llm import topscores


def plain_search(data, is_query, k, scale):
    rows = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in data
            if i is not None and v and all(x is not None and math.isfinite(x) and abs(x * scale) < 2 ** 26 for x in v)]
    found = []
    for q, a in rows:
        if is_query(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q and len(b) == len(a))
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [1.0, 40_000.0])
def test_top_scores_equal_a_sort(spark, monkeypatch, size):
    monkeypatch.setattr(topscores, "QUERIES", 20)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(700, 6)) * size
    points[100:400] = points[100]  # hundreds of equal scores
    data = [(i, p.tolist()) for i, p in enumerate(points)]
    data += [(None, [1.0] * 6), (700, None), (710, []), (720, [float("nan")] * 6), (730, [1.0, None]), (740, [float("inf")]),
             (750, [1e300] * 6), (760, [1.0, 2.0]), (770, [3.0, 1.0]), (780, [0.0] * 6), (790, [5.0])]
    df = spark.createDataFrame([(i, v, "kept") for i, v in data], "vec_id long, embedding array<double>, score string")
    got = topscores.top_scores(df.repartition(5), "id % 10 = 0")
    assert sorted(map(tuple, got.collect())) == plain_search(data, lambda i: i % 10 == 0, 10, 1024)


def test_an_empty_table_and_no_queries(spark):
    df = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert topscores.top_scores(df.limit(0), "true").collect() == []
    assert topscores.top_scores(df, "id = 2").collect() == []
    assert topscores.top_scores(df, "id = 1").collect() == []
