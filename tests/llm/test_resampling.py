import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from strata.llm.resampling import resample, run_crcs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, shortest, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)], len(words)


def plain_scores(docs, target, shortest, longest, buckets, seed, percent, min_words):
    """The same draw, written out text by text."""
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    s = Counter(bucket(x) for _, text in docs for x in runs(text, shortest, longest)[0])
    t = Counter(bucket(x) for text in target for x in runs(text, shortest, longest)[0])
    s_all, t_all = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for doc_id, text in docs:
        found, n_words = runs(text, shortest, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    eligible = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(eligible[:math.floor(percent * len(eligible) / 100)], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


def odd_documents(n=300):
    rng = random.Random(5)
    words = ["Apple", "apple", "Été", "x1", "don't", "漢字", "a\x00b", "—", "...", "w" * 300, "\n", "benchmark", "İ"]
    texts = [None, "", " .,! ", "same copy " * 30, "same copy " * 30, "long text " * 50_000]
    return list(enumerate(texts + [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(n)]))


@pytest.mark.parametrize("shortest,longest", [(1, 1), (2, 4)])
def test_crcs_of_runs(shortest, longest):
    texts = [t for _, t in odd_documents(40)]
    counts, crcs, owners = run_crcs(texts, shortest, longest)
    want = Counter((i, zlib.crc32(x.encode())) for i, t in enumerate(texts) for x in runs(t, shortest, longest)[0])
    assert Counter(zip(owners.tolist(), crcs.tolist())) == want
    assert counts.tolist() == [runs(t, 1, 1)[1] for t in texts]


@pytest.mark.parametrize("shortest,longest,buckets,percent", [(1, 1, 10_000, 10), (1, 2, 70_000, 55)])
def test_same_draw_as_text_by_text(spark, shortest, longest, buckets, percent):
    docs = odd_documents() + [(7, "same id " * 15), (None, "no id " * 15)]
    target = [None, "benchmark apple", "x1 x1 benchmark"]
    rows = resample(spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, rank int, buckets int").repartition(5),
                    spark.createDataFrame([(t,) for t in target], "text string"), percent, 11, buckets, shortest, longest).collect()
    want = plain_scores(docs, target, shortest, longest, buckets, 11, percent, 20)
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "word " * 20)], "doc_id long, text string")
    assert resample(none, some).count() == 0
    assert resample(some, none, percent=100).first()["rank"] == 1
