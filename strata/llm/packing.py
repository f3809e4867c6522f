"""Packing documents into fixed-length token sequences, neighbours in content side by side.

Each document's token ids are hashed into a vector, the vector is projected to a few
dimensions, and its place on a Hilbert curve through that space is the sort key.  Ranges of
the curve are packed in parallel: documents follow one another without gaps and are cut where
a sequence is full.  What is left at the end of a range fills sequences whose lengths are
powers of two, so that no padding is needed.

Null and empty texts hold the end token alone.  Repeated rows are packed each.  Equal keys are
split by document id, so many copies of one text do not meet in one range.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_run_folder
from strata.sources.inputs import read_input
from strata.tables import materialize

SEQUENCE = 4096
DIMENSIONS, BITS, BUCKETS = 3, 10, 1024
#: Tokens of a range of the curve, which one task packs.
RANGE_TOKENS = 4_000_000
#: Ranges at most; beyond that they grow with the input, and are sorted on disk.
MOST_RANGES = 20_000
#: White-space separated pieces whose ids a task remembers.
REMEMBERED = 150_000
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of integer points (rows; coordinates below 2**bits) along a Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations of each level, coarse to fine
        low = q - 1
        for i in range(n):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[0])
    q = top
    while q > 1:
        parity ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= parity
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


def _projection() -> np.ndarray:
    return np.random.default_rng(7).choice((-1.0, 1.0), size=(BUCKETS, DIMENSIONS))


def curve_point(ids: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """A document's place in the projected space: its hashed, damped and normalised token counts."""
    hashed = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(22)
    weights = np.log1p(np.bincount(hashed, minlength=BUCKETS))
    place = weights @ projection / (np.sqrt(weights @ weights) or 1.0)
    return np.clip((place + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


class PieceTokenizer:
    """Token ids by white-space separated piece; for tokenizers that drop white space and never look across it.

    Pieces seen lately are remembered in two generations, so that frequent ones stay.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        # Words of Western letters, with or without a full stop or comma, can skip the steps before the model
        # if these do no more than replace each letter and split the mark off.
        self.letters, self.marks, self.plain = {}, {}, None
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer and splitter:
            prepared = lambda text: [part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]
            letters = "".join(c for c in map(chr, range(256)) if c.isalpha())
            forms = ["".join(prepared(c)) for c in letters]
            if all(prepared(letters + mark) == ["".join(forms), *mark] for mark in ("", ".", ",")):
                self.letters = dict(zip(map(ord, letters), forms))
                self.marks = {mark: self._word(mark) for mark in ("", ".", ",")}
                self.plain = re.compile(f"([{letters}]+)([.,]?)").fullmatch

    def _word(self, word: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes() if word else b""

    def _piece(self, piece: bytes) -> bytes:
        ids = self.recent.get(piece) or self.older.get(piece)
        if not ids:
            text = piece.decode()
            found = self.plain and self.plain(text)
            if not found:
                ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            elif found[2]:
                ids = (self.recent.get(piece[:-1]) or self._word(found[1].translate(self.letters))) + self.marks[found[2]]
            else:
                ids = self._word(text.translate(self.letters))
        self.recent[piece] = ids
        return ids

    def ids(self, text: str | None) -> np.ndarray:
        pieces = (text or "").encode("utf-8", "replace").split()
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        found = list(map(self.recent.get, pieces))
        for i in [i for i, x in enumerate(found) if x is None]:
            found[i] = self._piece(pieces[i])
        return np.frombuffer(b"".join(found), np.uint32)


@lru_cache(maxsize=1)
def piece_tokenizer(definition: str) -> PieceTokenizer:
    """The tokenizer of this worker process, which keeps what it remembers from task to task."""
    return PieceTokenizer(definition)


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n, curve, ids): token ids with ``end_id`` added, as packed integers, and the place on the curve."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, projection = piece_tokenizer(definition.value), _projection()
        for batch in batches:
            ids = [np.append(tokenizer.ids(t), np.uint32(end_id)) for t in batch["text"]]
            points = np.array([curve_point(x, projection) for x in ids]).reshape(-1, DIMENSIONS)
            small = [x.astype("<u2") if x.max() < 1 << 16 else x for x in ids]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n": [len(x) for x in ids], "curve": hilbert_index(points),
                                "wide": [x.itemsize == 4 for x in small], "ids": [x.tobytes() for x in small]})

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")) \
        .mapInPandas(encode, "doc_id long, n long, curve long, wide boolean, ids binary")


def _take(queue: deque, size: int, sequence_id: int) -> list[tuple]:
    """One sequence of ``size`` tokens from the front of the queue of (doc_id, start, ids, total)."""
    pieces, offset = [], 0
    while offset < size:
        doc_id, start, ids, total = queue.popleft()
        part = ids[:size - offset]
        if len(part) < len(ids):
            queue.appendleft((doc_id, start + len(part), ids[len(part):], total))
        pieces.append((doc_id, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), total, sequence_id, offset))
        offset += len(part)
    return pieces


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    frame = lambda rows: pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
    queue: deque = deque()
    waiting, sequence_id = 0, TaskContext.get().partitionId() << 36
    for batch in batches:
        rows = []
        for doc_id, wide, ids in zip(batch["doc_id"], batch["wide"], batch["ids"]):
            ids = np.frombuffer(ids, "<u4" if wide else "<u2")
            queue.append((None if pd.isna(doc_id) else int(doc_id), 0, ids, len(ids)))
            waiting += len(ids)
            while waiting >= SEQUENCE:
                rows += _take(queue, SEQUENCE, sequence_id)
                waiting, sequence_id = waiting - SEQUENCE, sequence_id + 1
        yield frame(rows)
    rows = []
    while waiting:
        size = 1 << (waiting.bit_length() - 1)
        rows += _take(queue, size, sequence_id)
        waiting, sequence_id = waiting - size, sequence_id + 1
    yield frame(rows)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence; see ``PIECE_SCHEMA``.

    ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian 32-bit integers.
    """
    spark = docs.sparkSession
    # Range bounds are sampled before the sort; the written ids keep texts from being tokenized twice.
    ids = materialize(tokenized(docs, tokenizer_file, end_id, key, text), new_run_folder(spark, "packing") + "/ids")
    total = ids.agg(F.sum("n")).first()[0] or 0
    ranges = ids.repartitionByRange(min(int(total // RANGE_TOKENS) + 1, MOST_RANGES), "curve", "doc_id", F.xxhash64("ids"))
    return ranges.sortWithinPartitions("curve", "doc_id", F.xxhash64("ids")).select("doc_id", "wide", "ids").mapInPandas(_pack, PIECE_SCHEMA)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences; the tokenizer folder defaults to TOKENIZER_DIR."""
    return pack_documents(read_input(spark, folder, "documents"), default_tokenizer(tokenizer_dir))


def default_tokenizer(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
