import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from strata.llm import sentencepieces
from strata.llm.sentencepieces import WordSegmenter, marked_words, piece_round_trips, with_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def odd_texts():
    rng = random.Random(3)
    parts = [" ", " ", "  ", "▁", "\n", "\t", "the", "Wörter", "été,", "12345", "<s>", "</s>", "<0x0A>", "😀", "\x00", "ﬁ", "　", "漢字"]
    return [None, "", " ", "   ", "▁", " a", "a ", "  a  b ", "one long text " * 20_000, "x" * 5_000] + \
        ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(400)]


def test_words_join_to_the_text():
    for text in filter(None, odd_texts()):
        assert " ".join(marked_words(text)) == text.replace("▁", " ")


@pytest.mark.parametrize("table_words", [0, 5, 1000])
def test_same_ids_and_text_as_the_library(spark, library, monkeypatch, table_words):
    monkeypatch.setattr(sentencepieces, "word_table", lambda docs, model, text: {
        w: WordSegmenter(model).segment([w])[0] for w in ["the", "", " ", "été,", "one"][:table_words]})
    docs = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string").repartition(3)
    for row in with_pieces(docs, MODEL).collect():
        want = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.pieces.ids == want
        assert row.pieces.decoded == library.decode(want)


def test_few_remembered_words(library, monkeypatch):
    monkeypatch.setattr(sentencepieces, "REMEMBERED", 20)
    segmenter = WordSegmenter(open(MODEL, "rb").read())
    for text in odd_texts():
        assert np.frombuffer(segmenter.ids([text])[0], np.uint32).tolist() == library.encode(text or "")


def test_frequent_words_are_segmented_once(spark, library):
    docs = spark.createDataFrame([("b a a",), ("a b",), ("c",), (None,)], "text string")
    table = sentencepieces.word_table(docs, open(MODEL, "rb").read())
    assert {w: np.frombuffer(x, np.uint32).tolist() for w, x in table.items()} == {w: library.encode(w) for w in "ab"}
    assert len(sentencepieces.word_table(docs, open(MODEL, "rb").read(), size=1)) == 1


def test_digests_of_files(spark, library, tmp_path):
    rows = [(1, "some text", 7), (1, "some text", 7), (None, None, 7), (2, "  é ▁", 7)]
    schema = "doc_id long, text string, pieces int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(piece_round_trips(spark, str(tmp_path)).collect(), key=str)
    want = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert piece_round_trips(spark, f"{tmp_path}/none").count() == 0
