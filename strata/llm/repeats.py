"""Removal of long byte strings that an earlier document, or an earlier part of one, already holds.

A string of ``length`` bytes counts as repeated if it also starts earlier: in a document with a
smaller id, or before in the same one.  The bytes it covers are removed.

1. Texts are cut into phrases.  The key of a string is the smallest hash among its short
   substrings; a phrase covers the consecutive strings that take it from the same place.  Equal
   strings have equal keys, and within a phrase no string repeats.
2. Equal phrases fold: all but the first are repeated throughout.  This settles copies,
   however many there are, without moving any text.
3. Where different phrases share a key, their bytes are gathered by key and indexed by
   ``runindex``, whose match lengths tell which strings start earlier.  Keys with very many
   different phrases are settled by hashes of their single strings instead, which no task
   has to hold together.

A null text counts as empty.  Rows that repeat id and text are judged alike and none of them
counts as earlier than the other; rows with one id and different texts are told apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.runindex import repeated_starts
from strata.session import new_run_folder
from strata.sources.inputs import read_input
from strata.tables import materialize

LENGTH = 100
#: Bytes of the substrings whose hashes give a string its key; a power of two.
GRAM = 32
#: Strings keyed at once, so that a very long text needs little memory.
SLICE = 1 << 20
#: Different phrases of a key that are indexed together at most, and bytes of phrases in an index.
MANY_PHRASES, INDEX_BYTES = 5_000, 1 << 20
_PLACES = np.uint64((1 << 21) - 1)

_SPREAD = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _string_keys(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``GRAM``-byte substrings; for each start of a string, where its smallest one lies (the last of equals)."""
    hashes, width = _SPREAD[data], 1
    while width < GRAM:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, width, 2**64))
        hashes = hashes[:-width] * factor + hashes[width:]
        width *= 2
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    # The low bits hold the place, counted down, so one minimum finds both.
    lowest = (hashes | _PLACES) - np.arange(len(hashes), dtype=np.uint64)
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:len(lowest) - (span - width)], lowest[span - width:])
    return hashes, (_PLACES - (lowest & _PLACES)).astype(np.int64)


def phrases(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first start, number of starts) of each phrase."""
    found = []
    for begin in range(0, max(len(text) - length + 1, 0), SLICE):
        hashes, places = _string_keys(np.frombuffer(text, np.uint8)[begin:begin + SLICE + length - 1], length)
        starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        found.append((hashes[places[starts]].view(np.int64), starts + begin, np.diff(np.append(starts, len(places)))))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def in_parts(batches: Iterator[pd.DataFrame], size: int = 1 << 22) -> Iterator[pd.DataFrame]:
    """Batches cut so that each holds about ``size`` characters of text, or a single longer one."""
    for batch in batches:
        part = batch["text"].str.len().cumsum() // size
        yield from (rows for _, rows in batch.groupby(part, sort=False))


def _list_phrases(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            parts = []
            for doc, version, text in zip(batch["doc"], batch["version"], batch["text"]):
                data = text.encode("utf-8", "replace")
                keys, starts, counts = phrases(data, length)
                view = memoryview(data)
                prints = [xxhash.xxh3_64_intdigest(view[s:e]) for s, e in zip(starts.tolist(), (starts + counts + length - 1).tolist())]
                parts.append((np.full(len(keys), doc), np.full(len(keys), version), keys, np.array(prints, np.uint64).view(np.int64), starts, counts))
            rows = pd.DataFrame(dict(zip(("doc", "version", "key", "print", "start", "n"), map(np.concatenate, zip(*parts)))))
            # Copies within a batch fold here, so a passage that is everywhere is sent on once for each.
            rows = rows.sort_values(["key", "print", "doc", "version", "start"], ignore_index=True)
            same = (rows["key"].diff() == 0) & (rows["print"].diff() == 0)
            first = np.maximum.accumulate(np.where(same, 0, np.arange(len(rows))))
            at = rows[["doc", "version", "start"]].to_numpy()
            rows["again"] = (at != at[first]).any(axis=1) if len(rows) else False
            # A settled row needs no company: any key will do.
            rows.loc[rows["again"], "key"] = rows["doc"] * 1_000_003 + rows["start"]
            yield rows
    return listed


def _phrase_bytes(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            rows = []
            for doc, version, text, refs in zip(batch["doc"], batch["version"], batch["text"], batch["refs"]):
                data = text.encode("utf-8", "replace")
                rows += [(r["key"], r["many"], doc, version, r["start"], data[r["start"]:r["start"] + r["n"] + length - 1]) for r in refs]
            yield pd.DataFrame(rows, columns=["key", "many", "doc", "version", "start", "bytes"])
    return cut


def _ranges(doc: np.ndarray, version: np.ndarray, start: np.ndarray, length: int) -> pd.DataFrame:
    """Byte ranges covered by strings at the given starts; consecutive ones are joined."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]) | (start[1:] != start[:-1] + 1)
    first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(doc)])
    return pd.DataFrame({"doc": doc[first], "version": version[first], "from": start[first], "to": start[last] + length})


def _index_phrases(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def indexed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["doc", "version", "start"]).sort_values(["doc", "version", "start"])
        sizes = group["bytes"].map(len).to_numpy()
        text = np.frombuffer(b"".join(b + b"\0" for b in group["bytes"]), np.uint8).astype(np.int64) + 1
        ends = np.cumsum(sizes + 1) - 1
        text[ends] = 0  # ends a phrase; no byte equals it
        inside = np.arange(len(text)) - np.repeat(ends - sizes, sizes + 1)
        hit = np.flatnonzero(repeated_starts(text, length) & (inside + length <= np.repeat(sizes, sizes + 1)))
        row = np.searchsorted(ends, hit)
        columns = [group[c].to_numpy()[row] for c in ("doc", "version", "start")]
        return _ranges(columns[0], columns[1], columns[2] + inside[hit], length)
    return indexed


def _single_strings(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(xxhash.xxh3_128_digest(data[i:i + length]), doc, version, start + i)
                    for doc, version, start, data in zip(batch["doc"], batch["version"], batch["start"], batch["bytes"])
                    for i in range(len(data) - length + 1)]
            yield pd.DataFrame(rows, columns=["string", "doc", "version", "start"])
    return listed


def repeated_ranges(texts: DataFrame, length: int, folder: str) -> DataFrame:
    """Ranges (doc, version, from, to) of bytes to remove, which may overlap; ``texts`` has doc, version and text."""
    place = ["doc", "version", "start"]
    rows = texts.mapInPandas(_list_phrases(length), "doc long, version long, key long, print long, start long, n long, again boolean")
    equal = Window.partitionBy("key", "print").orderBy(*place)
    alike = Window.partitionBy("key")
    ranked = rows.repartition("key").withColumn("again", F.col("again") | (F.rank().over(equal) > 1)) \
        .withColumn("phrases", F.sum((~F.col("again")).cast("long")).over(alike)) \
        .withColumn("differ", F.min("print").over(alike) != F.max("print").over(alike))
    found = materialize(ranked.where("again or differ").select(*place, "n", "key", "again", "phrases"), f"{folder}/phrases")
    whole = found.where("again").select("doc", "version", F.col("start").alias("from"), (F.col("start") + F.col("n") + length - 1).alias("to"))

    refs = found.where("not again").groupBy("doc", "version").agg(F.collect_list(F.struct(
        "key", "start", "n", (F.col("phrases") > MANY_PHRASES).alias("many"))).alias("refs"))
    cut = materialize(texts.join(refs, ["doc", "version"]).mapInPandas(
        _phrase_bytes(length), "key long, many boolean, doc long, version long, start long, bytes binary"), f"{folder}/bytes")
    total = cut.where("not many").agg(F.sum(F.length("bytes"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("key"), F.lit(total // INDEX_BYTES + 1))
    span = "doc long, version long, from long, to long"
    indexed = cut.where("not many").groupBy(shard.alias("shard")).applyInPandas(_index_phrases(length), span)

    strings = cut.where("many").mapInPandas(_single_strings(length), "string binary, doc long, version long, start long")
    first = strings.groupBy("string").agg(F.min(F.struct(*place)).alias("first"))
    later = strings.join(first, "string").where(F.struct(*place) > F.col("first")) \
        .select("doc", "version", F.col("start").alias("from"), (F.col("start") + length).alias("to"))
    return whole.union(indexed).union(later)


def _joined(ranges: list | None) -> list[tuple[int, int]]:
    """Ranges in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for low, high in sorted((r["from"], r["to"]) for r in (() if ranges is None else ranges)):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out


def _kept(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _with_ranges(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """``docs`` with the column ``_ranges`` of byte ranges to remove."""
    ids = {"_doc": F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))), "_version": F.xxhash64(text)}
    texts = docs.select(ids["_doc"].alias("doc"), ids["_version"].alias("version"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = repeated_ranges(texts, length, new_run_folder(docs.sparkSession, "repeats"))
    by_doc = ranges.groupBy(F.col("doc").alias("_doc"), F.col("version").alias("_version")).agg(
        F.collect_list(F.struct("from", "to")).alias("_ranges"))
    return docs.withColumns(ids).join(by_doc, ["_doc", "_version"], "left").drop("_doc", "_version")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated bytes cut out of the text; characters that a cut splits go too.

    A column ``n_chars`` is set to the new length in characters.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([t if r is None or t is None else _kept(t.encode("utf-8", "replace"), _joined(r)).decode("utf-8", "ignore")
                          for t, r in zip(texts, ranges)], dtype=object)

    out = _with_ranges(docs, key, text, length).withColumn(text, cut(F.col(text), "_ranges"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length(text).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def repeat_report(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256) for every row."""
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def judge(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for t, r in zip(texts, ranges):
            data, spans = (t or "").encode("utf-8", "replace"), _joined(r)
            rows.append((len(data), sum(b - a for a, b in spans), len(spans), hashlib.sha256(_kept(data, spans)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    judged = _with_ranges(docs.select(key, text), key, text, length).select(F.col(key), judge(F.col(text), "_ranges").alias("j"))
    return judged.select(key, "j.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the bytes that an earlier one already holds counted and cut."""
    return repeat_report(read_input(spark, folder, "documents"))
