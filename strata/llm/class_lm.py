"""Scoring texts with a class-based n-gram language model.

Words belong to classes, found by exchange clustering: each word moves to the class that makes
the class pairs of neighbouring words most likely, until the sweeps are done.  A token's
probability is that of its class after the previous token's class, times that of the word
within its class.

Every training word takes part.  The ``UNITS`` most frequent words are exchanged one by one, with
the others standing in by their endings.  Then each of the others, in parallel, moves to the class
that suits the classes of its own neighbours best.  Counts and classes of the most frequent words
travel with the model; those of all others are joined to the texts' words.  Half a count of each
known rare word is set aside for words never seen, whose class is that of their ending.

A null text counts as empty; an empty text still has its end token.  Repeated rows are scored
(and, if trained on, counted) each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.language import held_out
from strata.llm.taskmemory import counted_words, limit_batches
from strata.session import new_run_folder
from strata.sources.inputs import read_input
from strata.tables import materialize

#: The end of a text, as a word: no word is empty.
END = ""
UNITS, ENDINGS, ENDING = 1200, 300, 3
CLASSES, SWEEPS = 48, 8
#: Words whose counts travel with the model.
FREQUENT = 150_000
#: Bytes of texts whose words, neighbours or pairs of units are counted at once.
PIECE_BYTES = 8 << 20
#: Tokens by which a class's successors lean on the overall class frequencies.
SMOOTHING = 5.0


def words_in(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case; white space is ASCII only."""
    return (text or "").encode("utf-8", "replace").lower().split()


def tokens_in(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, every token as its place among them, and the bounds of each text's tokens.

    Words are those of ``words_in``, for a whole column at once, and an end closes each text.
    """
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # Splitting leaves an empty word after a closing space, and one for an empty text: the end.
    texts = pc.binary_join_element_wise(texts, pc.if_else(pc.equal(texts, ""), "", " "), "")
    lists = pc.ascii_split_whitespace(texts)
    tokens = lists.flatten().dictionary_encode()
    return tokens.dictionary, tokens.indices.to_numpy(), lists.offsets.to_numpy()


def _places(words: pa.Array, among: pa.Array) -> np.ndarray:
    """Where each word stands in ``among``, -1 if it does not."""
    return pc.fill_null(pc.index_in(words, value_set=among), -1).to_numpy()


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each unit; ``pairs[a, b]`` counts how often b follows a."""
    pairs = pairs.astype(float)
    followed, follows, columns = pairs.sum(1), pairs.sum(0), pairs.T.copy()
    order = np.argsort(-(followed + follows), kind="stable")
    of = np.empty(len(pairs), np.int64)
    of[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[of]
    joint = member.T @ pairs @ member
    before, after = joint.sum(1), joint.sum(0)
    g = lambda x: x * np.log(np.maximum(x, 1e-12))
    diagonal = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for u in order:
            own, itself = of[u], pairs[u, u]
            out, into = np.bincount(of, pairs[u], classes), np.bincount(of, columns[u], classes)
            out[own] -= itself
            into[own] -= itself
            joint[own] -= out
            joint[:, own] -= into
            joint[own, own] -= itself
            before[own] -= followed[u]
            after[own] -= follows[u]
            np.maximum(joint, 0, out=joint)
            now = g(joint)
            rows, cols = g(joint + out) - now, g(joint + into[:, None]) - now
            gain = rows.sum(1) - rows[diagonal, diagonal] + cols.sum(0) - cols[diagonal, diagonal]
            gain += g(joint[diagonal, diagonal] + out + into + itself) - now[diagonal, diagonal]
            gain -= g(before + followed[u]) - g(before) + g(after + follows[u]) - g(after)
            best = int(gain.argmax())
            best = best if gain[best] > gain[own] + 1e-9 else own
            moved += best != own
            of[u] = best
            joint[best] += out
            joint[:, best] += into
            joint[best, best] += itself
            before[best] += followed[u]
            after[best] += follows[u]
        if not moved:
            break
    return of


@dataclass
class Units:
    """What is clustered: frequent words, endings of the others, and one unit for the rest."""

    frequent: pa.Array  # words, by row of counts and unit
    counts: np.ndarray
    unit: np.ndarray
    endings: pa.Array
    size: int

    def rows_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the frequent words (-1 for others), and the units of all."""
        rows = _places(words, self.frequent)
        units, rare = self.unit[rows], np.flatnonzero(rows < 0)
        ending = _places(pc.utf8_slice_codeunits(words.take(pa.array(rare)), -ENDING), self.endings)
        units[rare] = np.where(ending < 0, self.size - 1, self.size - 1 - len(self.endings) + ending)
        return rows, units


@dataclass
class ClassModel:
    units: Units
    classes: np.ndarray  # of units: where words start, and where unseen words stay
    frequent: np.ndarray  # classes of the frequent words, by row
    transition: np.ndarray  # log10 P(class | previous class)
    within: np.ndarray  # log10 of the class's tokens
    words: DataFrame  # (word, n, class) of all training words
    tokens: int
    distinct: int


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for counts in counted_words(batches, lambda text: [*words_in(text), b""]):
        yield pd.DataFrame({"word": [w.decode("utf-8", "replace") for w in counts], "n": list(counts.values())})


def _units(counts: DataFrame) -> Units:
    top = counts.where(F.col("word") != END).orderBy(F.col("n").desc(), "word").limit(FREQUENT).toPandas()
    ends = counts.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0
    words = [END, *top["word"]]
    rare = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(w,) for w in words[:UNITS]], "word string")), "word", "left_anti")
    endings = rare.groupBy(F.right("word", F.lit(ENDING)).alias("ending")).agg(F.sum("n").alias("n")) \
        .orderBy(F.col("n").desc(), "ending").limit(ENDINGS).toPandas()["ending"]
    own = min(len(words), UNITS)
    ending_units = {e: own + i for i, e in enumerate(endings)}
    size = own + len(ending_units) + 1
    unit = np.array([i if i < own else ending_units.get(w[-ENDING:], size - 1) for i, w in enumerate(words)], np.int64)
    return Units(pa.array(words, pa.string()), np.array([ends, *top["n"]], float), unit, pa.array(list(endings), pa.string()), size)


def cluster(docs: DataFrame, folder: str, text: str = "text") -> ClassModel:
    """Count and classify the words of all rows of ``docs``; the counts and classes are kept as tables in ``folder``."""
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(text).alias("text"))
    counts = materialize(texts.mapInPandas(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), f"{folder}/counts")
    tokens, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    units = _units(counts)
    shared = docs.sparkSession.sparkContext.broadcast(units)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = shared.value
        n = np.zeros(units.size * units.size, np.int64)
        for words, line in _pieces(batches):
            line = units.rows_of(words)[1][line]
            n += np.bincount(line[:-1] * units.size + line[1:], minlength=len(n))
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n[found])], ["pair", "n"])

    def dense_row(group: pd.DataFrame) -> pd.DataFrame:
        row = np.zeros(shared.value.size)
        np.add.at(row, group["pair"].to_numpy() % len(row), group["n"].to_numpy())
        return pd.DataFrame({"unit": [int(group["pair"].iloc[0]) // len(row)], "row": [row.tobytes()]})

    found = texts.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # At most UNITS + ENDINGS + 1 rows of as many counts come to the driver, whatever the input.
    pairs = np.zeros((units.size, units.size))
    for r in found.groupBy(F.floor(F.col("pair") / units.size)).applyInPandas(dense_row, "unit long, row binary").toLocalIterator():
        pairs[r["unit"]] = np.frombuffer(r["row"])
    classes = exchange_classes(pairs)
    member = np.eye(CLASSES)[classes]
    words = materialize(_settle_words(texts, units, classes, member.T @ pairs @ member), f"{folder}/words")
    top = words.where(F.col("word") != END).orderBy(F.col("n").desc(), "word").limit(FREQUENT).toPandas()
    frequent = np.zeros(len(units.counts), np.int64)
    frequent[0] = classes[0]
    frequent[_places(pa.array(top["word"], pa.string()), units.frequent)] = top["class"]

    flat = np.zeros((CLASSES, CLASSES))
    return ClassModel(units, classes, frequent, flat, flat[0], words, tokens or 0, distinct)


def _class_pairs(lines: pd.Series) -> np.ndarray:
    """For every token of ``lines``, the classes of the one before and of itself as one number."""
    line = np.frombuffer(b"".join(lines), np.uint8).astype(np.uint16)
    # Every line closes with an end, which is also what comes before the next line, and before the first.
    return np.roll(line, 1) * CLASSES + line


def learn_transitions(model: ClassModel, lines: DataFrame) -> ClassModel:
    """The model with class frequencies counted from ``lines`` (see ``classified``)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            pairs += np.bincount(_class_pairs(batch["line"]), minlength=len(pairs))
        yield pd.DataFrame({"pair": np.arange(len(pairs)), "n": pairs})

    joint = np.zeros(CLASSES * CLASSES)
    for r in lines.select("line").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        joint[r["pair"]] = r["n"]
    joint = joint.reshape(CLASSES, CLASSES)
    size = joint.sum(0)
    share = (size + 1) / (size.sum() + CLASSES)
    transition = np.log10((joint + SMOOTHING * share) / (joint.sum(1, keepdims=True) + SMOOTHING))
    return replace(model, transition=transition, within=np.log10(np.maximum(size, 1)))


def train(docs: DataFrame, folder: str, text: str = "text") -> ClassModel:
    """Learn from all rows of ``docs``."""
    model = cluster(docs, folder, text)
    return learn_transitions(model, classified(docs, model, f"{folder}/lines", [], text))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Distinct words, and the texts' words as places among them, in pieces of whole texts with an end before and after each."""
    held, size = [pa.array([""])], 0
    for batch in batches:
        held.append(batch.column("text").cast(pa.string()))
        size += held[-1].nbytes
        if size >= PIECE_BYTES:
            piece = tokens_in(pa.concat_arrays(held))[:2]
            held, size = held[:1], 0
            yield piece
    if size:
        yield tokens_in(pa.concat_arrays(held))[:2]


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two ``bounds``."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def _settle_words(texts: DataFrame, units: Units, classes: np.ndarray, joint: np.ndarray) -> DataFrame:
    """(word, n, class) of all words; those that were not exchanged one by one choose by their neighbours' classes."""
    shared = texts.sparkSession.sparkContext.broadcast((units, classes))
    own = min(len(units.counts), UNITS)

    def neighbours(words: pa.Array, line: np.ndarray) -> pa.RecordBatch:
        units, classes = shared.value
        ids = units.rows_of(words)[1]
        of, free = classes[ids], ids >= own
        at = np.flatnonzero(free[line])
        word = line[at].astype(np.int64) * 2 * CLASSES
        found, n = np.unique(np.concatenate([word + of[line[at - 1]], word + CLASSES + of[line[at + 1]]]), return_counts=True)
        place, code = np.divmod(found, 2 * CLASSES)
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        bounds = np.append(starts, len(found))
        return pa.RecordBatch.from_arrays([words.take(pa.array(place[starts])), _packed(code.astype(np.uint8), bounds),
                                           _packed(n.astype("<u4"), bounds)], ["word", "codes", "times"])

    # The gain of a word that is small beside its class, for each class.
    into, out = np.log(joint + 0.5), np.log(joint.T + 0.5)
    before, after = np.log(joint.sum(1) + 0.5), np.log(joint.sum(0) + 0.5)

    def settle(words: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        n = counts[:, :CLASSES].sum(1)
        gain = counts[:, :CLASSES] @ into + counts[:, CLASSES:] @ out - n[:, None] * (before + after)
        return pa.RecordBatch.from_arrays([words, pa.array(n.astype(np.int64)), pa.array(gain.argmax(1))], ["word", "n", "class"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of words; the last word of a batch may go on in the next one."""
        words, counts = pa.array([], pa.string()), np.zeros((0, 2 * CLASSES))
        for batch in batches:
            if not batch.num_rows:
                continue
            names = pa.concat_arrays([words, batch.column("word").cast(pa.string())])
            new = np.append(True, pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False))
            place = np.cumsum(new) - 1
            total = np.zeros((place[-1] + 1, 2 * CLASSES))
            total[:len(words)] = counts
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8)
            times = np.frombuffer(b"".join(batch.column("times").to_pylist()), "<u4")
            np.add.at(total, (np.repeat(place[len(words):], pc.binary_length(batch.column("codes")).to_numpy()), codes), times)
            found = names.filter(pa.array(new))
            yield settle(found[:-1], total[:-1])
            words, counts = found[-1:], total[-1:]
        yield settle(words, counts)

    # One row a word and piece of text is shuffled, and summed as it streams by.
    found = texts.mapInArrow(lambda batches: (neighbours(*piece) for piece in _pieces(batches)), "word string, codes binary, times binary") \
        .repartition("word").sortWithinPartitions("word")
    first = [(w, int(units.counts[i]), int(classes[i])) for i, w in enumerate(units.frequent[:own].to_pylist()) if units.counts[i]]
    schema = "word string, n long, class long"
    return found.mapInArrow(choose, schema).union(texts.sparkSession.createDataFrame(first, schema))


def _with_rare(rows: DataFrame, units: Units, words: DataFrame) -> DataFrame:
    """``rows`` (with a column _text) with _rare: the text's known words that do not travel with the model, with n and class.

    Texts are matched by hash: should two share one, both get the words of both, which does no harm.
    """
    shared = rows.sparkSession.sparkContext.broadcast(units.frequent)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, line, bounds = tokens_in(batch.column("_text").cast(pa.string()))
            at = np.flatnonzero((_places(words, shared.value) < 0)[line])
            text = np.searchsorted(bounds, at, "right") - 1
            text, word = np.divmod(np.unique(text * len(words) + line[at]), max(len(words), 1))
            yield pa.RecordBatch.from_arrays([batch.column("_hash").take(pa.array(text)), words.take(pa.array(word))], ["_hash", "word"])

    rows = rows.withColumn("_hash", F.xxhash64("_text"))
    found = rows.select("_hash", "_text").mapInArrow(rare, "_hash long, word string").join(words, "word")
    found = found.groupBy("_hash").agg(F.collect_set(F.struct("word", "n", "class")).alias("_rare"))
    return rows.join(found, "_hash", "left").drop("_hash")


def classified(docs: DataFrame, model: ClassModel, folder: str, keep: list[str], text: str = "text") -> DataFrame:
    """What scoring needs of each text, stored in ``folder`` beside the ``keep`` columns.

    ``line`` holds the class of every token, one byte each; ``counted`` and ``emitted`` are the sums over
    tokens of log10 of their smoothed count and of their count within the class.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.units, model.classes, model.frequent))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, classes, frequent = shared.value
        for batch in batches:
            words, line, bounds = tokens_in(batch.column("_text").cast(pa.string()))
            rows, unit = units.rows_of(words)
            counts, of = np.where(rows < 0, 0, units.counts[rows]), np.where(rows < 0, classes[unit], frequent[rows])
            known = batch.column("_rare").flatten()
            at = _places(words, pc.struct_field(known, "word").cast(pa.string()))
            found = np.flatnonzero(at >= 0)
            for values, name in ((counts, "n"), (of, "class")):
                values[found] = pc.struct_field(known, name).to_numpy()[at[found]]
            exact = (rows >= 0) & (rows < UNITS)
            emission = np.log10(np.maximum(np.where(exact, counts, counts - 0.5), 0.5))
            sums = [np.add.reduceat(x[line], bounds[:-1]) if len(line) else x[:0] for x in ((counts > 0).astype(np.int64), np.log10(counts + 0.1), emission)]
            columns = [np.diff(bounds).astype(np.int64), *sums]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *map(pa.array, columns), _packed(of.astype(np.uint8)[line], bounds)],
                                             [*keep, "n_tokens", "n_known", "counted", "emitted", "line"])

    rows = _with_rare(docs.select(*keep, F.col(text).alias("_text")), model.units, model.words)
    schema = StructType([*docs.select(*keep).schema, *StructType.fromDDL("n_tokens long, n_known long, counted double, emitted double, line binary")])
    return materialize(rows.mapInArrow(read, schema), folder)


def score_lines(lines: DataFrame, model: ClassModel, keep: list[str]) -> DataFrame:
    """``keep`` columns, n_tokens, n_known, train_tokens, base_score (unigrams) and score for every row of ``lines``."""
    unit = float(np.log10(model.tokens + 0.1 * (model.distinct + 1)))
    step = (model.transition - model.within).ravel()

    @F.pandas_udf("double")
    def classes(packed: pd.Series) -> pd.Series:
        starts = np.cumsum([0, *map(len, packed)])[:-1]
        return pd.Series(np.add.reduceat(step[_class_pairs(packed)], starts) if len(starts) else [], dtype=float)

    return lines.select(*keep, "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                        (F.col("counted") - F.col("n_tokens") * F.lit(unit)).alias("base_score"), (classes("line") + F.col("emitted")).alias("score"))


def score_texts(docs: DataFrame, model: ClassModel, folder: str, keep: list[str], text: str = "text") -> DataFrame:
    """Score every row of ``docs``; see ``score_lines``."""
    return score_lines(classified(docs, model, folder, keep, text), model, keep)


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the documents is held out from training."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text", held_out("doc_id", 10, 0).alias("held_out"))
    target, keep = new_run_folder(spark, "class-model"), ["doc_id", "held_out"]
    model = cluster(docs.where(~F.col("held_out")), target)
    lines = classified(docs, model, f"{target}/lines", keep)
    return score_lines(lines, learn_transitions(model, lines.where(~F.col("held_out"))), keep)
