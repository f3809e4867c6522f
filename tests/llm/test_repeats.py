import hashlib
import os
import random

import numpy as np

from strata.llm import repeats
from strata.llm.repeats import repeat_report, without_repeats
from strata.llm.runindex import repeated_starts


def plain(texts, length):
    """Marks by a set of every string seen so far; ``texts`` in order of id."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            s = data[i:i + length]
            if s in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(s)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def check(spark, texts, length=100):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in repeat_report(docs, length=length).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, length)


def test_index_matches_brute_force():
    rnd = random.Random(4)
    for _ in range(100):
        text = [rnd.randrange(3) for _ in range(rnd.randrange(80))] * rnd.choice((1, 2))
        seen, want = set(), []
        for i in range(len(text)):
            s = tuple(text[i:i + 4])
            want.append(len(s) == 4 and s in seen)
            seen.add(s)
        assert repeated_starts(np.array(text, np.int64), 4).tolist() == want


def made_up_texts():
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(30) for _ in range(4)]
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 101, "ab" * 300, "same line.\n" * 80]
    texts += [prose(20) + rnd.choice(passages)[rnd.randrange(40):] + prose(20) for _ in range(60)]
    texts += [texts[10]] * 3 + [texts[12][:150] + "X" + texts[12][150:]] + [prose(400)] * 2
    return texts


def test_matches_brute_force(spark):
    check(spark, made_up_texts())


def test_frequent_keys_and_slices(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MANY_PHRASES", 3)
    monkeypatch.setattr(repeats, "SLICE", 50)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 2000)
    check(spark, made_up_texts())


def test_given_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    check(spark, [r.text for r in docs.orderBy("doc_id").collect()])


def test_cut_texts_and_repeated_rows(spark):
    schema = "doc_id long, text string, n_chars int"
    assert repeat_report(spark.createDataFrame([], schema)).count() == 0
    line = "".join(chr(0x4E00 + i) for i in range(80))
    rows = [(1, line, 80), (1, line, 80), (2, "start " + line, 86), (None, "z", 1), (3, None, None)]
    got = sorted((r.doc_id or 0, r.text, r.n_chars) for r in without_repeats(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, "z", 1), (1, line, 80), (1, line, 80), (2, "start ", 6), (3, None, None)]
