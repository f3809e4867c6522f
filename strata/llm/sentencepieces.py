"""Token ids of a SentencePiece model, and the text that they stand for.

Where no piece of the vocabulary reaches across a white-space marker, a text can be cut before
each run of spaces and every marked word segmented by itself.  The corpus's marked words are
counted, each of the most frequent ones is segmented once into a table, and a document's ids are
joined from that table by position.  Words beyond ``table_words`` are segmented in the tasks that
meet them, once a task; the ids are the library's own either way.

Null and empty texts hold the begin and end ids alone.  Repeated rows are encoded each, whole texts
of any length at once; other columns stay as they are.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.taskmemory import counted_words, limit_batches
from strata.sources.inputs import read_input

MARK = "▁"
MARKED_WORD = re.compile(" *[^ ]+| +$")
#: Words whose ids are shared with all tasks, and the longest of them in characters.
TABLE_WORDS, TABLE_WORD_LENGTH = 200_000, 64
#: Characters of other words that a task remembers, and of texts that it segments together.
REMEMBERED, TOGETHER = 3_000_000, 1_000_000


def marked_words(text: str) -> list[str]:
    """A text's marked words without their first marker; joined with spaces they give the text.

    Further markers stay with the word that follows them, and those at the end form a word of their own.
    """
    text = text.replace(MARK, " ")
    words = text.split(" ") if text else []
    return [w[1:] for w in MARKED_WORD.findall(" " + text)] if "" in words else words


class WordSegmenter:
    """Ids of marked words, packed as 32-bit integers, from a shared table or the library."""

    def __init__(self, model: bytes, table: dict[str, bytes] | None = None):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        self.table, self.seen, self.size = table or {}, {}, 0
        self.lone_marker = array("I", [self.library.piece_to_id(MARK)]).tobytes()

    def check(self) -> None:
        """Fail if the model's pieces cross markers, or if it changes texts before it cuts them."""
        crossing = re.compile(f"[^{MARK}]{MARK}")
        if any(crossing.search(self.library.id_to_piece(i)) for i in range(self.library.get_piece_size())):
            raise ValueError("pieces of this model reach across white space")
        probe = "  two ﬁ  "
        if self.library.decode(self.library.encode(probe)) != probe:
            raise ValueError("this model changes white space or letters")

    def segment(self, words: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() if word else self.lone_marker
                for word, ids in zip(words, self.library.encode(words, num_threads=1))]

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of whole texts, without begin and end."""
        texts = [marked_words(t or "") for t in texts]
        found = [list(map(self.table.get, words)) for words in texts]
        rare = {word for words, ids in zip(texts, found) if None in ids for word, x in zip(words, ids) if x is None}
        new = [w for w in rare if w not in self.seen]
        self.size += sum(map(len, new))
        if self.size > REMEMBERED:
            new = list(rare)
            self.seen, self.size = {}, sum(map(len, new))
        self.seen.update(zip(new, self.segment(new)))
        return [b"".join([x or self.seen[w] for w, x in zip(words, ids)]) for words, ids in zip(texts, found)]


def word_table(docs: DataFrame, model: bytes, text: str = "text", size: int = TABLE_WORDS) -> dict[str, bytes]:
    """The corpus's ``size`` most frequent marked words, each segmented once."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for counts in counted_words(batches, lambda t: marked_words(t or "")):
            short = [(w, n) for w, n in counts.items() if len(w) <= TABLE_WORD_LENGTH]
            yield pd.DataFrame(short, columns=["word", "n"])

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter = WordSegmenter(model)
        for batch in batches:
            yield pd.DataFrame({"word": batch["word"], "ids": segmenter.segment(batch["word"].tolist())})

    counts = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = counts.where("n > 1").orderBy(F.desc("n"), "word").limit(size)
    found = frequent.select("word").mapInPandas(segment, "word string, ids binary").toPandas()
    return dict(zip(found["word"], map(bytes, found["ids"])))


def with_pieces(docs: DataFrame, model_file: str, text: str = "text", column: str = "pieces") -> DataFrame:
    """``docs`` with a struct column: the ``ids`` of each text, begin and end included, and the text ``decoded`` from them.

    A column of that name is replaced.
    """
    limit_batches(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = f.read()
    WordSegmenter(model).check()
    table = word_table(docs, model, text)
    shared = docs.sparkSession.sparkContext.broadcast((model, table))

    @F.pandas_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        segmenter = WordSegmenter(*shared.value)
        begin, end = segmenter.library.bos_id(), segmenter.library.eos_id()
        for texts in batches:
            together = texts.str.len().fillna(0).cumsum() // TOGETHER
            for _, part in texts.groupby(together, sort=False):
                ids = [np.concatenate(([begin], np.frombuffer(x, np.int32), [end]), dtype=np.int32) for x in segmenter.ids(part.tolist())]
                yield pd.DataFrame({"ids": ids, "decoded": [segmenter.library.decode(x.tolist()) for x in ids]})

    return docs.withColumn(column, encode(F.col(text)))


def piece_round_trips(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = with_pieces(read_input(spark, folder, "documents").select("doc_id", "text"), model_file)

    @F.pandas_udf("string")
    def ids_digest(ids: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(np.asarray(x, "<u4").tobytes()).hexdigest() for x in ids])

    return docs.select("doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"), ids_digest("pieces.ids").alias("ids_sha256"),
                       F.sha2("pieces.decoded", 256).alias("decoded_sha256"))
