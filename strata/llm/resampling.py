"""Drawing the documents whose word runs look most like those of a target collection.

Runs of words are hashed by CRC-32 into buckets.  A bucket's gain says how much more common it is
in the target than in the corpus; a document's weight is the sum over its runs, and Gumbel noise
from a hash of its id turns the greatest scores into a draw without replacement.

Each text is scanned once: its words, joined by single spaces, give a running CRC at every word
end.  The CRC of any run of words then follows from two of them, since a prefix's share can be
shifted over the run's length and cancelled in GF(2).  The buckets are kept as small integers,
so neither the counts nor the weights read the texts again.

Null and empty texts have no words and weight 0.  Repeated rows count and are ranked each, a null
id as if it were empty text; other columns are not needed and do not clash.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import new_run_folder
from strata.sources.inputs import read_input
from strata.tables import materialize

#: Letters A-Z become lower-case; other ASCII characters but letters and digits part words.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_ALL = np.uint32(0xFFFFFFFF)
#: Characters of texts scanned at once.
SCAN = 4_000_000


def _zero_byte_table() -> np.ndarray:
    """CRC register after one zero byte, by its low byte."""
    register = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        register = np.where(register & 1, (register >> 1) ^ np.uint32(0xEDB88320), register >> 1).astype(np.uint32)
    return register


_STEP = _zero_byte_table()


def _shift_tables(bits: int = 32) -> list[np.ndarray]:
    """For each k, tables by byte of a register that shift it over 2**k zero bytes."""
    values = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [_STEP[values & 255] ^ (values >> 8)]
    while len(tables) < bits:
        tables.append(_shifted_by(tables[-1], tables[-1]))
    return tables


def _shifted_by(registers: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][registers & 255] ^ table[1][registers >> 8 & 255] ^ table[2][registers >> 16 & 255] ^ table[3][registers >> 24]


_SHIFTS = _shift_tables()


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What CRCs of prefixes add to the CRC of a text that goes on for ``lengths`` bytes."""
    out = crcs.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(lengths >> k & 1)
        out[chosen] = _shifted_by(out[chosen], _SHIFTS[k])
    return out


def run_crcs(texts: list[str | None], shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text; CRC-32 of each run of ``shortest`` to ``longest`` words in a text; the number of its text."""
    words, counts = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = (text or "").encode().translate(_TO_WORDS).split()
        counts[i] = len(found)
        words += found
    # One scan over all words: what came before a run cancels, also where it belongs to another text.
    ends = np.fromiter(accumulate(words, lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    before = ends[:-1] ^ _ALL
    starts = _STEP[(before ^ np.uint32(32)) & 255] ^ (before >> 8) ^ _ALL
    places = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    first_bytes = places - np.diff(places, prepend=0)
    owner = np.repeat(np.arange(len(texts)), counts)
    crcs, owners = [], []
    for n in range(shortest, longest + 1):
        i = np.flatnonzero(owner[:len(owner) - n + 1] == owner[n - 1:]) if len(owner) >= n else np.zeros(0, np.int64)
        last = i + n - 1
        crcs.append(ends[last + 1] ^ shift(starts[i], places[last] - first_bytes[i] - 1))
        owners.append(owner[i])
    return counts, np.concatenate(crcs), np.concatenate(owners)


def run_buckets(docs: DataFrame, buckets: int, shortest: int, longest: int, key: str | None = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, buckets): the bucket of each run of words, as packed 32- or 16-bit integers."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = batch["text"].str.len().fillna(0).cumsum() // SCAN
            for _, rows in batch.groupby(part, sort=False):
                counts, crcs, owners = run_crcs(rows["text"].tolist(), shortest, longest)
                order = np.argsort(owners, kind="stable")
                found = np.split((crcs % np.uint32(buckets)).astype(kind)[order], np.cumsum(np.bincount(owners, minlength=len(rows)))[:-1])
                yield pd.DataFrame({"doc_id": rows["doc_id"], "n_words": counts, "buckets": [x.tobytes() for x in found]})

    identifier = F.col(key) if key else F.lit(None)
    return docs.select(identifier.cast("string").alias("doc_id"), F.col(text).alias("text")) \
        .mapInPandas(scan, "doc_id string, n_words long, buckets binary")


def bucket_counts(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall in each bucket."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["buckets"]:
                total += np.bincount(np.frombuffer(packed, kind), minlength=buckets)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    counts = np.zeros(buckets, np.int64)
    for row in runs.select("buckets").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Rounded log ratio of each bucket's smoothed share, in thousandths."""
    t_all, s_all, size = int(target.sum()), int(corpus.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def ranked(rows: DataFrame, order: list, folder: str) -> DataFrame:
    """``rows`` with their ``rank`` (1, 2, 3 ...) in an order over all of them, without one task seeing them all.

    Ranges of the order are written to ``folder`` and numbered in parallel, each after the sizes of those before it.
    """
    ranges = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), folder)
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_n"))
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_place", place).join(F.broadcast(before), "_range") \
        .withColumn("rank", F.col("_before") + F.col("_place")).drop("_range", "_before", "_place")


def resample(docs: DataFrame, target: DataFrame, percent: float = 10, seed: int = 2024, buckets: int = 10_000, shortest: int = 1,
             longest: int = 1, min_words: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's (doc_id, n_features, weight, score, rank); rank is null for those not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, ties to the smaller id.
    """
    folder = new_run_folder(docs.sparkSession, "resampling")
    runs = materialize(run_buckets(docs, buckets, shortest, longest, key, text), folder + "/runs")
    gain = gains(bucket_counts(run_buckets(target, buckets, shortest, longest, None, text), buckets), bucket_counts(runs, buckets))
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    @F.pandas_udf("n_features long, weight long")
    def weigh(packed: pd.Series) -> pd.DataFrame:
        found = [np.frombuffer(x, kind) for x in packed]
        return pd.DataFrame({"n_features": [len(x) for x in found], "weight": [int(gain[x].sum()) for x in found]})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("doc_id", F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = runs.select(F.col("doc_id").cast(docs.schema[key].dataType).alias("doc_id"), (F.col("n_words") >= min_words).alias("_long"),
                         weigh("buckets").alias("_w"), noise.alias("_noise")) \
        .select("doc_id", "_long", "_w.n_features", "_w.weight", (F.col("_w.weight") + F.col("_noise")).alias("score"))
    # Short documents come last in the order, so the ranks of the others are those among themselves.
    placed = ranked(scored, [F.desc("_long"), F.desc("score"), F.col("doc_id")], folder + "/ranges")
    drawn = math.floor(percent * runs.where(F.col("n_words") >= min_words).count() / 100)
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("_long") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents that look most like the benchmark texts."""
    return resample(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))
