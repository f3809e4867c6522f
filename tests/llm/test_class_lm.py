import math
import os
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from strata.llm import class_lm
from strata.llm.class_lm import class_model_scores, exchange_classes, score_texts, train
from strata.session import new_run_folder


def lowered(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


def test_scores_on_given_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    texts = {r.doc_id: lowered(r.text) for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = Counter(w for i, t in texts.items() if i not in held for w in t)
    total = sum(counts.values())
    unit = math.log10(total + 0.1 * (len(counts) + 1))
    rows = {r.doc_id: r for r in class_model_scores(spark, folder).collect()}
    assert set(rows) == set(texts)
    for i, t in texts.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(t), sum(w in counts for w in t), total)
        assert math.isclose(r.base_score, sum(math.log10(counts[w] + 0.1) - unit for w in t), rel_tol=1e-9)
    assert sum(rows[i].score for i in held) > sum(rows[i].base_score for i in held)


def test_probabilities_sum_to_one_with_room_for_new_words(spark, monkeypatch):
    for name, value in (("UNITS", 6), ("ENDINGS", 3), ("FREQUENT", 9)):
        monkeypatch.setattr(class_lm, name, value)
    text = "a b a b c d a b ab bc cd abc abd xyz xyz qed a"
    docs = spark.createDataFrame([(0, text), (1, "b a " + text)], "doc_id long, text string")
    folder = new_run_folder(spark, "test")
    model = train(docs, folder)
    known = sorted({*text.split()})
    probes = spark.createDataFrame([(i, w) for i, w in enumerate(["", *known])], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(probes, model, folder + "-probes", ["doc_id"]).collect()}
    # A one-word text is the word, then the end; divide the end out to get the word after a start.
    start = model.frequent[0]
    of = {r["word"]: r["class"] for r in model.words.collect()}
    after = lambda w: model.transition[of[w], start] - model.within[start] + math.log10(2)
    total = 10 ** scores[0] + sum(10 ** (scores[i + 1] - after(w)) for i, w in enumerate(known))
    assert 0.6 < total <= 1 + 1e-9


def test_rare_words_choose_by_their_neighbours(spark, monkeypatch):
    for name, value in (("UNITS", 7), ("ENDINGS", 1), ("FREQUENT", 8)):
        monkeypatch.setattr(class_lm, name, value)
    # Made-up words with one ending: half of them stand between a and b like p, half between c and d like q.
    lines = [(i, " ".join(f"a x{i}{j}ing b a p b" if i % 2 else f"c x{i}{j}ing d c q d" for j in range(20))) for i in range(10)]
    model = train(spark.createDataFrame(lines, "doc_id long, text string"), new_run_folder(spark, "test"))
    words = {r["word"]: (r["n"], r["class"]) for r in model.words.collect()}
    assert len(words) == 207 and words["a"][0] == 200 and words[""][0] == 10 and words["p"][1] != words["q"][1]
    for i in range(10):
        assert {words[f"x{i}{j}ing"] for j in range(20)} == {(1, words["p" if i % 2 else "q"][1])}


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((12, 12))
    for a in range(12):
        for b in range(12):
            pairs[a, b] = 50 if a % 2 != b % 2 else 1
    of = exchange_classes(pairs, 2)
    assert len(set(of[::2])) == len(set(of[1::2])) == 1 and of[0] != of[1]


def test_columns_are_read_like_single_texts():
    texts = [None, "", " ", "\n\t", "One two  ONE", " \x0blead\x0cÄÖ\x1cx\x85y\xa0Z\r\n", "\x00 a\x00", "end", "漢字 \u3000 İı"]
    for some in (texts, texts[:1], []):
        words, line, bounds = class_lm.tokens_in(pa.array(some, pa.string()))
        read = [[words[i].as_py().encode() for i in line[x:y]] for x, y in zip(bounds, bounds[1:])]
        assert read == [[*class_lm.words_in(t), b""] for t in some] and len(set(words.to_pylist())) == len(words)


def test_reading_takes_no_step_for_each_word(monkeypatch):
    monkeypatch.setattr(class_lm, "PIECE_BYTES", 100_000)
    texts = [" ".join(f"w{i * j % 9973}" for j in range(100)) for i in range(1000)]
    batches = [pa.RecordBatch.from_arrays([pa.array(texts[i:i + 100])], ["text"]) for i in range(0, 1000, 100)]
    units = class_lm.Units(pa.array(["", "w0", "w1"]), np.ones(3), np.arange(3), pa.array(["997"]), 5)
    calls, tokens = 0, 0

    def count(frame, event, value):
        nonlocal calls
        calls += event.endswith("call")

    before = sys.getprofile()
    sys.setprofile(count)
    try:
        for words, line in class_lm._pieces(iter(batches)):
            tokens += len(units.rows_of(words)[1][line]) - 1
    finally:
        sys.setprofile(before)
    assert tokens == 101_000 and calls < 5000


def test_odd_rows(spark):
    schema = "doc_id long, text string, score string, n long"
    empty = spark.createDataFrame([], schema)
    folder = new_run_folder(spark, "test")
    model = train(empty, folder)
    assert score_texts(empty, model, folder + "-none", ["doc_id"]).count() == 0
    docs = spark.createDataFrame([(None, None, "x", 1), (1, "", "x", 1), (1, "", "x", 1), (2, "new " * 40_000, "x", 1)], schema)
    rows = score_texts(docs, train(docs.limit(0), folder + "-2"), folder + "-3", ["doc_id"]).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 1, 40_001] and all(math.isfinite(r.score) for r in rows)
    assert {r.n_known for r in rows} == {0}
