import math
import random
from collections import Counter

from strata.llm.mixing import mix_sources, mixing_exponent

SCHEMA = "doc_id long, source string, text string, tokens string"


def corpus(spark):
    rows = [(i, "large", "w " * 10, "x") for i in range(4000)] + [(10_000 + i, "small", "w " * 10, "x") for i in range(400)]
    return spark.createDataFrame(rows + [(20_000 + i, None, "w " * 10, "x") for i in range(1000)], SCHEMA)


def test_every_document_is_used_within_the_limit(spark):
    docs = corpus(spark)
    rows = mix_sources(docs, max_repetition=2.0).collect()
    uses = Counter(r.doc_id for r in rows)
    assert set(uses) == {r.doc_id for r in docs.collect()}
    assert max(uses.values()) == 2 and min(uses.values()) == 1
    by_source = Counter(r.source for r in rows)
    assert by_source["large"] == 4000 and abs(by_source["small"] - 800) <= 1
    # The exponent that doubles the smallest source: 10 ** (1 - a) = 2.
    assert abs(by_source[None] - 1000 * 4 ** math.log10(2)) <= 2
    assert len({(r.doc_id, r["_pass"]) for r in rows}) == len(rows)


def test_budget_and_entropy(spark):
    docs = corpus(spark)
    goal = 0.9
    rows = mix_sources(docs, entropy=goal, budget=20_000).collect()
    share = [n / len(rows) for n in Counter(r.source for r in rows).values()]
    assert abs(10 * len(rows) - 20_000) <= 40
    assert abs(-sum(p * math.log(p) for p in share) - goal) < 0.01


def test_exponent_limits(spark):
    equal = spark.createDataFrame([(5,), (5,)], "tokens long")
    assert mixing_exponent(equal, 2.0, None) < 0.01
    apart = spark.createDataFrame([(1,), (1000,)], "tokens long")
    assert mixing_exponent(apart, 1.0, None) > 0.999


def test_odd_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a", None, "x"), (2, "a", "", "x"), (None, None, "w", "x"), (3, "b", "w w", "x"), (3, "b", "w w", "x")]
    uses = Counter(r.doc_id for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect())
    assert set(uses) == {1, 2, 3, None} and uses[3] >= 2


def test_uses_follow_from_the_weights(spark):
    """Documents of uneven length, against passes worked out from the sources' totals in plain Python."""
    draw = random.Random(5)
    docs = [(i, source, "w " * draw.choice([0, 1, 5, 40, 300]), "x") for source, n in (("a", 900), ("b", 300), ("c", 40), (None, 120)) for i in
            draw.sample(range(10 ** 9), n)]
    size = {i: text.count("w") for i, _, text, _ in docs}
    of = {s: [i for i, source, *_ in docs if source == s] for s in ("a", "b", "c", None)}
    total = {s: sum(size[i] for i in ids) for s, ids in of.items()}
    largest, smallest = max(total.values()), min(total.values())
    for limit, budget in ((3.0, None), (1.5, 100_000), (1.5, 9_000)):
        uses = Counter(r.doc_id for r in mix_sources(spark.createDataFrame(docs, SCHEMA), max_repetition=limit, budget=budget).collect())
        exponent = 1 - math.log(limit) / math.log(largest / smallest)
        weight = {s: n ** exponent for s, n in total.items()}
        for s, ids in of.items():
            tokens = weight[s] / sum(weight.values()) * budget if budget else total[s] * (total[s] / largest) ** (exponent - 1)
            whole = int(tokens / total[s] + 1e-6)
            assert {uses[i] for i in ids if size[i]} <= {whole, whole + 1}
            # The last pass ends with the first document that no longer fits.
            spent = sum(uses[i] * size[i] for i in ids)
            assert tokens - 301 <= spent <= tokens + 1e-3 * tokens, (s, limit, budget, tokens, spent)
