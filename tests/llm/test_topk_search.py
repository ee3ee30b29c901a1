import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltlake.llm import topk_search
from voltlake.llm.topk_search import top_k


def brute_force(rows, k):
    usable = [(i, n, [math.floor(1024 * float(x)) for x in v]) for n, (i, v, _) in enumerate(rows)
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for query, place, a in usable:
        if query % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, n, b in usable if n != place and len(a) == len(b))
            found += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_equals_brute_force_on_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "ROWS", 40)
    monkeypatch.setattr(topk_search, "QUERIES", 10)
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in np.float32(draw.normal(size=8))], "x") for i in range(120)]
    rows += [(200 + i, rows[0][1], None) for i in range(15)]  # ties
    rows += [(5, rows[5][1], "again"), (5, rows[6][1], "again"), (300, None, "x"), (305, [], "x"), (None, rows[1][1], "x")]
    rows += [(310, [1.0, None] * 4, "x"), (315, [math.nan] * 8, "x"), (320, [math.inf] * 8, "x")]
    rows += [(400, [1.0, 2.0], "x"), (401, [-3.0, 1.0], "x"), (405, [1e5, -1e5], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = top_k(table, F.col("vec_id") % 5 == 0, k=10)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k(table, F.col("vec_id") % 5 == 0, k=10).count() == 0


def test_large_components_count(spark):
    rows = [(0, [2.5e6, 1.0], "x"), (1, [-2.5e6, 0.0], "x"), (2, [3.0, 1e9], "x"), (3, [1.0, 2.0], "x"), (5, [0.5, -3.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    for k in (2, 10):
        assert sorted(map(tuple, top_k(table, F.col("vec_id") % 5 == 0, k).collect())) == brute_force(rows, k)


def test_scores_beyond_64_bits_are_an_error(spark):
    for large in (1e8, 1e30):
        table = spark.createDataFrame([(0, [large]), (1, [large])], "vec_id long, embedding array<float>")
        with pytest.raises(Exception, match="64 bits"):
            top_k(table, F.col("vec_id") % 5 == 0, k=1).collect()
