"""Language identification that looks at whole words first and at their letters only when it must.

A known word scores by its log frequency in each language.  An unseen word falls back to
character n-grams, longest first, down to single letters.  The model is bounded: it is
fitted on at most about ``training_docs`` labelled documents and keeps ``max_words`` words
and ``max_grams`` n-grams, the most frequent ones; other words fall back to n-grams.

A text that is null or holds no letter is undetermined (``und``, score 0).  Repeated rows count and are
predicted each, and an empty table gives an empty result; texts of any length are read whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.inputs import read_input

UNDETERMINED = "und"
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
LONGEST_GRAM = 4
#: Documents of a rare language to learn from.
FEWEST = 200
#: White-space separated pieces whose scores a task remembers.
REMEMBERED = 120_000


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with marked ends; single letters come without the marks."""
    marked = word if size == 1 else f"<{word}>"
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Per-language log frequencies of words and of n-grams, as rows of one table; row 0 is for what is unknown."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray
    prior: np.ndarray
    #: Rows of ``_scores`` by white-space separated piece; row 0 stands for pieces without a letter.
    _rows: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def evidence(self, word: str) -> list[int]:
        """Rows whose mean scores a word: its own, or those of the longest of its n-grams that are known."""
        row = self.words.get(word)
        if row is not None:
            return [row]
        get = self.grams.get
        for size in range(LONGEST_GRAM, 0, -1):
            known = [r for g in grams(word, size) if (r := get(g))]
            if known:
                return known
        return [0]

    def _add(self, pieces: list[str]) -> None:
        rows, starts, owners = [], [], []
        for piece in pieces:
            words = [piece] if piece.isalpha() else WORD.findall(piece)
            self._rows[piece] = owner = len(self._rows) + 1 if words else 0
            for word in words:
                starts.append(len(rows))
                owners.append(owner)
                rows += self.evidence(word)
        if rows:
            sizes = np.diff([*starts, len(rows)])
            np.add.at(self._scores, owners, np.add.reduceat(self.table[rows], starts) / sizes[:, None])

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability."""
        counts = Counter((text or "").lower().split())
        if not self.languages:
            return UNDETERMINED, 0.0
        total, letters, pieces = self.prior.copy(), False, list(counts)
        times = np.fromiter(counts.values(), float, len(counts))
        for start in range(0, len(pieces), REMEMBERED // 4):
            part = pieces[start:start + REMEMBERED // 4]
            if self._scores is None or len(self._rows) + len(part) > REMEMBERED:
                self._rows, self._scores = {}, np.zeros((REMEMBERED + 1, len(self.languages)))
            known = self._rows
            self._add([p for p in part if p not in known])
            rows = [known[p] for p in part]
            total += times[start:start + len(part)] @ self._scores[rows]
            letters = letters or any(rows)
        if not letters:
            return UNDETERMINED, 0.0
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pieces: Counter = Counter()
        for lang, text in zip(batch["lang"], batch["text"]):
            pieces.update((lang, p) for p in (text or "").lower().split())
        counts: Counter = Counter()
        for (lang, piece), n in pieces.items():
            for word in WORD.findall(piece):
                counts[lang, word] += n
        yield pd.DataFrame([(lang, w, n) for (lang, w), n in counts.items()], columns=["lang", "word", "n"])


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, word, n in zip(batch["lang"], batch["word"], batch["n"]):
            for size in range(1, LONGEST_GRAM + 1):
                for g in grams(word, size):
                    counts[lang, g] += n
        yield pd.DataFrame([(lang, g, n) for (lang, g), n in counts.items()], columns=["lang", "word", "n"])


def _log_frequencies(counts: DataFrame, languages: list[str], limit: int) -> tuple[list[str], np.ndarray]:
    """The ``limit`` most frequent items and their smoothed log frequency by language."""
    columns = [f"_{i}" for i in range(len(languages))]  # languages may have any name
    by_lang = counts.groupBy("word").agg(F.sum("n").alias("_all"), *[F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(c)
                                                                     for x, c in zip(languages, columns)])
    top = by_lang.orderBy(F.desc("_all"), "word").limit(limit).toPandas()
    table = top[columns].to_numpy(float) if len(top) else np.zeros((0, len(languages)))
    sums = {r["lang"]: float(r["n"]) for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    sizes = np.array([sums.get(x, 0.0) for x in languages])
    return top["word"].tolist(), np.log((table + 0.5) / (sizes + 0.5 * max(len(top), 1)))


def train(labelled: DataFrame, training_docs: int = 20_000, max_words: int = 60_000, max_grams: int = 60_000) -> LanguageModel:
    """Fit on rows of (doc_id, text, lang); rows with a null language are left out.

    Documents are drawn by a hash of their id, so the same ones are drawn at any partitioning.  Of a rare
    language about ``FEWEST`` are drawn, or all there are; how frequent each is comes from all rows.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    docs = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(docs)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)), np.zeros(0))
    share = training_docs / sum(docs.values())
    limits = F.lit(int(1_000_000 * min(share, 1.0)))
    for lang, n in docs.items():
        if share * n < FEWEST:
            limits = F.when(F.col("lang") == lang, int(1_000_000 * min(FEWEST / n, 1.0))).otherwise(limits)
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limits)
    words = drawn.select("lang", "text").mapInPandas(_count_words, "lang string, word string, n long") \
        .groupBy("lang", "word").agg(F.sum("n").alias("n")).persist()
    try:
        known, scores = _log_frequencies(words, languages, max_words)
        letters = words.mapInPandas(_count_grams, words.schema).groupBy("lang", "word").agg(F.sum("n").alias("n")).persist()
        pieces, gram_scores = _log_frequencies(letters, languages, max_grams)
        letters.unpersist()
    finally:
        words.unpersist()
    prior = np.log(np.array([docs[x] for x in languages], float) / sum(docs.values()))
    table = np.concatenate([np.zeros((1, len(languages))), scores, gram_scores])
    return LanguageModel(languages, {w: 1 + i for i, w in enumerate(known)},
                         {g: 1 + len(known) + i for i, g in enumerate(pieces)}, table, prior)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                  predicted: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its probability; columns of those names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    found = docs.withColumn("_language", predict(F.col(text)))
    return found.withColumn(predicted, F.col("_language.lang")).withColumn(score, F.col("_language.score")).drop("_language")


def held_out(key: str, parts: int, part: int) -> Column:
    """True for the rows of one of ``parts`` folds, by CRC-32 of the key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a quarter of the documents is held out from training."""
    docs = read_input(spark, folder, "documents")
    fold = held_out("doc_id", 4, 2)
    model = train(docs.where(~fold).select("doc_id", "text", "lang"))
    return with_language(docs.select("doc_id", "text", fold.alias("held_out")), model).drop("text")
