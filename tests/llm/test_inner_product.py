import math
import random

from pyspark.sql import functions as F

from strata.llm import inner_product
from strata.llm.inner_product import top_products

SCHEMA = "vec_id long, embedding array<float>, label int, norm string"


def plain(rows, k=10):
    """Every query against every candidate."""
    ints = {}
    for i, v, *_ in rows:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            ints[i] = [math.floor(1024 * x) for x in v]
    return {(q, r + 1, i, -s) for q in ints if q % 100 == 0
            for r, (s, i) in enumerate(sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:k])}


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "BLOCK", 64)
    rnd = random.Random(3)
    grid = lambda scale: [round(rnd.gauss(0, scale) * 64) / 64 for _ in range(12)]  # exact in 32-bit floats
    rows = [(i, grid(rnd.choice((0.1, 0.5, 2.0))), 0, "x") for i in range(900)]
    rows += [(1000 + i, rows[100][1], 0, "x") for i in range(130)]  # ties
    rows += [(2000, None, 0, "x"), (2100, [None] + [1.0] * 11, 0, "x"), (2200, [float("nan")] * 12, 0, "x"), (2300, [float("inf")] * 12, 0, "x"),
             (2400, [0.0] * 12, 0, "x"), (2500, [], 0, "x"), (2600, [1.0, -2.0], 0, "x")]
    got = {tuple(r) for r in top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).collect()}
    assert got == plain(rows)


def test_few_and_no_candidates(spark):
    rows = [(0, [1.0, 2.0], 0, "x"), (100, [3.0, -1.0], 0, "x"), (7, [0.5, 0.5], 0, "x")]
    for n in (0, 1, 3):
        got = {tuple(r) for r in top_products(spark.createDataFrame(rows[:n], SCHEMA), F.col("vec_id") % 100 == 0).collect()}
        assert got == plain(rows[:n])
