import itertools
import zlib

import numpy as np
from tokenizers import Tokenizer

from strata.llm.packing import SEQUENCE, default_tokenizer, hilbert_index, pack_documents


def test_hilbert_neighbours_touch():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    order = points[np.argsort(hilbert_index(points, 3))]
    assert sorted(hilbert_index(points, 3)) == list(range(512))
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_round_trip(spark):
    texts = [None, "", "One", "Ünḯcode  don't\tstop now 12345", "x<|endoftext|>y", "same text"] + ["same text"] * 20
    texts += [" ".join(f"word{i * j % 97}," for j in range(i * 40)) for i in range(1, 40)] + ["long one " * 9000, "a b ΟΔΟΣ ς"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(4)
    rows = pack_documents(docs, default_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        part = want[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length > 0 and r.doc_tokens == len(want[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    assert set(by_doc) == set(want)
    for doc, pieces in by_doc.items():
        assert sum(p.length for p in pieces) == len(want[doc])
        assert len({p.start for p in pieces}) == len(pieces)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda p: p.offset)
        assert [p.offset for p in pieces] == [0, *itertools.accumulate(p.length for p in pieces)][:-1]
        size = sum(p.length for p in pieces)
        assert size == SEQUENCE or size & (size - 1) == 0


def test_empty_and_repeated(spark):
    schema = "doc_id long, text string"
    assert pack_documents(spark.createDataFrame([], schema), default_tokenizer()).count() == 0
    rows = pack_documents(spark.createDataFrame([(None, "a"), (3, "b"), (3, "b")], schema), default_tokenizer()).collect()
    assert sum(r.length for r in rows) == 6 and {r.doc_id for r in rows} == {None, 3}
