import random
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import collocations as module
from strata.llm.automata import CountTransducer
from strata.llm.collocations import collocations, cut_scores


def plain(rows, longest, min_count, percent, top):
    """The same report, phrase by phrase."""
    counts, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            counts.update((lang, " ".join(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {}
    for (lang, phrase), a in counts.items():
        words = phrase.split(" ")
        if len(words) > 1 and a >= min_count:
            cuts = [(counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[lang, phrase] = (a, l, r, n[lang], score)
    out = []
    for lang in n:
        kept = [(p, *v) for (g, p), v in found.items() if g == lang and not any(
            g2 == lang and len(q.split(" ")) > len(p.split(" ")) and f" {p} " in f" {q} " and 100 * w[0] >= percent * v[0] for (g2, q), w in found.items())]
        kept.sort(key=lambda x: (-x[5], -x[1], x[0].encode()))
        out += [(lang, rank, *row) for rank, row in enumerate(kept[:top], 1)]
    return sorted(out)


def corpus():
    rng = random.Random(8)
    words = ["New", "york", "city", "the", "the", "a\x00b", "été", "漢字", ",", ".", "\n", "\t", "\x0b", "  ", "x" * 40, "İ", "\x1f"]
    langs = ["en", "de", None, "en"]
    rows = [(rng.choice(langs), " ".join(rng.choices(words, k=rng.randrange(50)))) for _ in range(300)]
    return rows + [("en", None), ("xx", ""), (None, "...,"), ("en", "New York City " * 3000), ("en", "same row"), *[("en", "same row here")] * 12]


@pytest.mark.parametrize("longest,shard_words,range_characters,top", [(3, 1_500_000, 16_000_000, 2000), (4, 2_000, 5_000, 20), (2, 500, 100_000, 5)])
def test_same_report_as_phrase_by_phrase(spark, monkeypatch, longest, shard_words, range_characters, top):
    monkeypatch.setattr(module, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(module, "RANGE_CHARACTERS", range_characters)
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, "y") for r in rows], "lang string, text string, n int, phrase string").repartition(4)
    got = collocations(docs, longest, 10, 50, top)
    assert sorted(map(tuple, got.collect())) == plain(rows, longest, 10, 50, top)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_scores_beyond_64_bits(spark):
    a, l, r = 3_037_000_499_987, 3_037_000_500_123, 4_037_000_500_977
    table = spark.createDataFrame([("en", 2, "a b", a), ("en", 1, "a", l), ("en", 1, "b", r)], "lang string, size int, phrase string, n long")
    assert cut_scores(table).first().score == 1_000_000 * a * a // (l * r)


def test_union_of_transducers():
    rng = np.random.default_rng(2)
    want, automata = Counter(), []
    for _ in range(5):
        words = sorted({str(x).encode() for x in rng.integers(0, 30, 20)})
        counts = Counter(tuple(rng.integers(0, len(words), 3).tolist()) for _ in range(200))
        phrases = sorted(counts)
        automaton = CountTransducer.build(words, np.array(phrases).T, np.array([counts[p] for p in phrases]))
        assert len(automaton.arcs[0][0]) == len({p[0] for p in phrases})
        want.update({tuple(words[i] for i in p): counts[p] for p in phrases})
        automata += automaton.parts(np.array(phrases)[:, 1] % 3).values()
    whole = CountTransducer.union([CountTransducer.unpack(*a.pack()) for a in automata])
    assert {tuple(whole.words[i] for i in p): n for p, n in zip(np.array(whole.columns()).T.tolist(), whole.weights.tolist())} == want
