"""Phrases whose words occur together far more often than their parts would by chance, per language.

1. Each shard of a language's texts becomes a count transducer, built from its sorted phrases and
   cut into ranges of the hashed first two words (``automata``).
2. The shards' transducers of a range are united and their counts summed.
3. Phrases are counted from short to long.  A phrase can only be frequent if what is left without
   its last or its first word is, so a bit set of fixed size, into which frequent phrases are
   hashed, spares most of the longer ones.  Where it lets one pass wrongly, the count drops it.
4. The parts of a frequent phrase are frequent too: their counts are joined to score each cut.

A null text counts as empty and a null language as ``und``.  Repeated rows count each; texts of
any length are counted whole; other columns are not used.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.automata import CountTransducer, phrase_keys
from strata.operators.topk import top_k_per_group
from strata.session import new_run_folder
from strata.sources.inputs import read_input
from strata.tables import materialize

#: A-Z become lower-case, a tab a space, and whatever ends a piece a full stop.
_MARKS = b".,;:!?\n\v\f\r"
_TO_PIECES = bytes(c + 32 if 65 <= c <= 90 else 46 if c in _MARKS else 32 if c == 9 else c for c in range(256))
#: Words of a shard, and characters of text for each range of prefixes.
SHARD_WORDS, RANGE_CHARACTERS = 1_500_000, 16_000_000
#: log2 of the bits in the set of frequent phrases, and of those in one of its blocks.
FILTER, BLOCK = 27, 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
AUTOMATON = "lang string, size int, part long, words binary, arcs array<binary>, weights binary"


def _hashes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array([*words, None], object), categorize=False)[:-1]


def _phrase_hashes(lang: str, columns: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    out = np.full(len(columns[0]), _hashes([lang.encode()])[0])
    for column in columns:
        out = (out ^ hashes[column]) * _ODD
        out ^= out >> np.uint64(32)
    return out


def _places(hashes: np.ndarray) -> np.ndarray:
    """Bits of phrases in the set of frequent ones."""
    return (hashes >> np.uint64(64 - FILTER)).astype(np.int64)


class Shard:
    """The words of some texts of one language, as numbers; number 0 ends a piece."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.texts, self.size = [np.array([self.numbers[b"."]])], 1

    def add(self, text: str) -> None:
        tokens = text.encode().translate(_TO_PIECES).replace(b".", b" . ").split()
        tokens.append(b".")
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens)))
        self.size += len(tokens)

    def transducers(self, lang: str, sizes: list[int], frequent: np.ndarray | None) -> Iterator[tuple[int, CountTransducer, np.ndarray]]:
        """For each size, the counted phrases and the hash of each one's first two words."""
        words = sorted(self.numbers)
        placed = np.empty(len(words), np.int64)
        placed[[self.numbers[w] for w in words]] = np.arange(len(words))
        text, end, hashes = placed[np.concatenate(self.texts)], placed[0], _hashes(words)
        for size in sizes:
            starts = np.flatnonzero(text != end)
            for k in range(1, size):
                starts = starts[text[starts + k] != end]  # texts end with an end of piece, so start + k exists
            if frequent is not None:
                for first in (0, 1):
                    bit = _places(_phrase_hashes(lang, [text[starts + first + k] for k in range(size - 1)], hashes))
                    starts = starts[(frequent[bit >> 3] >> (bit & 7) & 1).astype(bool)]
            columns = [text[starts + k] for k in range(size)]
            _, chosen, counts = np.unique(phrase_keys(columns, len(words)), return_index=True, return_counts=True)
            columns = [c[chosen] for c in columns]
            if len(chosen):
                yield size, CountTransducer.build(words, columns, counts), _phrase_hashes(lang, columns[:2], hashes)


def count_phrases(docs: DataFrame, sizes: list[int], min_count: int, ranges: int, frequent: np.ndarray | None = None) -> DataFrame:
    """(lang, size, phrase, n, place) of phrases that occur ``min_count`` times; null phrases hold a language's number of words."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards: dict[str, Shard] = defaultdict(Shard)

        def finish() -> Iterator[pd.DataFrame]:
            for lang, shard in shards.items():
                rows = [(lang, size, part, *automaton.pack())
                        for size, whole, prefixes in shard.transducers(lang, sizes, shared.value)
                        for part, automaton in whole.parts((prefixes % np.uint64(ranges)).astype(np.int64)).items()]
                yield pd.DataFrame(rows, columns=["lang", "size", "part", "words", "arcs", "weights"])
            shards.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                shards[lang].add(text)
                if sum(s.size for s in shards.values()) > SHARD_WORDS:
                    yield from finish()
        yield from finish()

    def unite(group: pd.DataFrame) -> pd.DataFrame:
        lang, size = group["lang"].iloc[0], int(group["size"].iloc[0])
        whole = CountTransducer.union([CountTransducer.unpack(*row) for row in zip(group["words"], group["arcs"], group["weights"])])
        often = whole.weights >= min_count
        columns = [c[often] for c in whole.columns()]
        places = _places(_phrase_hashes(lang, columns, _hashes(whole.words)))
        phrases = [b" ".join(whole.words[i] for i in row).decode() for row in zip(*[c.tolist() for c in columns])]
        sizes, counts = [size] * len(phrases), whole.weights[often].tolist()
        if size == 1:
            sizes, phrases, counts = [*sizes, 0], [*phrases, None], [*counts, int(whole.weights.sum())]
            places = np.append(places, 0)
        rows = [(lang, *row) for row in zip(sizes, phrases, counts, places.tolist())]
        return pd.DataFrame(rows, columns=["lang", "size", "phrase", "n", "place"])

    return docs.mapInPandas(build, AUTOMATON).groupBy("lang", "size", "part") \
        .applyInPandas(unite, "lang string, size int, phrase string, n long, place long")


def frequent_set(phrases: DataFrame) -> np.ndarray:
    """The places of ``phrases`` as a bit set of 2**FILTER bits, gathered in blocks."""

    def block(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << BLOCK, np.uint8)
        bits[group["place"].to_numpy() & ((1 << BLOCK) - 1)] = 1
        return pd.DataFrame({"block": [int(group["place"].iloc[0]) >> BLOCK], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    blocks = phrases.select("place").distinct().groupBy(F.shiftright("place", BLOCK)).applyInPandas(block, "block long, bits binary")
    out = np.zeros((1 << (FILTER - BLOCK), 1 << (BLOCK - 3)), np.uint8)
    for row in blocks.toLocalIterator():
        out[row.block] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def cut_scores(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, size, a, l, r, score) of every phrase of two or more words, for its lowest-scoring cut.

    The score of a cut is a * a / (l * r) in millionths, rounded down: a, l and r count the phrase and its two parts.
    """
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice("_words", start, length), " ")
    cuts = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("_words"),
                                            F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "size", "a", "k", part(F.lit(1), F.col("k")).alias("_left"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("_right"))
    known = lambda side, n: phrases.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = cuts.join(known("_left", "l"), ["lang", "_left"]).join(known("_right", "r"), ["lang", "_right"])
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    top = F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a"))
    score = F.call_function("div", top, exact("l") * exact("r")).cast("long")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(lowest).select("lang", "phrase", "size", "a", "_cut.l", "_cut.r", "_cut.score")


def without_fragments(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases inside a longer one that occurs at least ``percent`` per cent as often."""
    words = F.split("phrase", " ")
    inner = phrases.where("size > 2").select("lang", F.col("a").alias("_longer"), "size", words.alias("_words")) \
        .select("lang", "_longer", "size", "_words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("_n")) \
        .select("lang", "_longer", "_words", "_n", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("_n") + 1)).alias("_at")) \
        .groupBy("lang", F.array_join(F.slice("_words", F.col("_at"), F.col("_n")), " ").alias("phrase")).agg(F.max("_longer").alias("_longer"))
    return phrases.join(inner, ["lang", "phrase"], "left").where(F.expr(f"_longer is null or 100 * _longer < {percent} * a")).drop("_longer")


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, fragment_percent: int = 50, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words: (lang, rank, phrase, a, l, r, n, score)."""
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    folder = new_run_folder(docs.sparkSession, "collocations")
    ranges = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // RANGE_CHARACTERS + 1
    counted = [materialize(count_phrases(docs, [1, 2], min_count, ranges), folder + "/2")]
    for size in range(3, longest + 1):
        frequent = frequent_set(counted[-1].where(F.col("size") == size - 1))
        counted.append(materialize(count_phrases(docs, [size], min_count, ranges, frequent), f"{folder}/{size}"))
    phrases = counted[0]
    for more in counted[1:]:
        phrases = phrases.union(more)
    n_words = phrases.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    found = without_fragments(materialize(cut_scores(phrases), folder + "/scores"), fragment_percent)
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    return top_k_per_group(found, ["lang"], order, top, salt_by="phrase").join(n_words, "lang") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words in the documents of each language."""
    return collocations(read_input(spark, folder, "documents"))
