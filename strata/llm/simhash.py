"""Near-duplicate documents by SimHash, found with a covering family of bit masks.

A document's fingerprint has 64 bits, each the majority vote of that bit over the hashes of
its word shingles.  Documents whose fingerprints differ in at most ``radius`` bits are linked,
and links chain into groups.

Candidates come from masks that leave no gap.  Each bit gets a vector of ``radius + 1`` binary
digits; each non-zero vector v gives a mask of the bits whose vector has an odd product with v.
At most ``radius`` differing bits leave some v with an even product for all of them, so the two
fingerprints agree under that mask: every pair within the radius meets in some table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.session import new_run_folder
from strata.sources.inputs import read_input
from strata.tables import materialize

#: Shingles whose bits are counted at once.
BLOCK = 1 << 14
#: Fingerprints of a bucket that are compared at once; larger buckets are split into pairs of blocks.
BUCKET_BLOCK = 512


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority-vote fingerprint of a text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    if len(words) < shingle:
        shingles = iter([b" ".join(words)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        total = len(words) - shingle + 1
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42), shingles)
    votes = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        block = np.fromiter(hashes, np.uint64, min(BLOCK, total - start))
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total).view(np.int64)[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks, as signed 64-bit integers, one of which hides any ``radius`` given bits."""
    vectors = [1 + bit % ((1 << (radius + 1)) - 1) for bit in range(64)]
    masks = []
    for v in range(1, 1 << (radius + 1)):
        mask = sum(1 << bit for bit, x in enumerate(vectors) if (x & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _fingerprints(shingle: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "print": np.array([fingerprint(t, shingle) for t in batch["text"]], np.int64)})


def _spanning_links(radius: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that connect what lies within ``radius`` in each bucket: one per fingerprint at most, not all pairs."""
    for batch in batches:
        a, b = [], []
        for prints in batch["prints"]:
            prints = np.unique(np.asarray(prints, np.int64))
            near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= radius
            group = np.arange(len(prints))
            while True:  # every fingerprint takes the smallest group among its neighbours
                smaller = np.where(near, group[None, :], len(prints)).min(axis=1)
                smaller = smaller[smaller]
                if (smaller == group).all():
                    break
                group = smaller
            a.append(prints)
            b.append(prints[group])
        if a:
            a, b = np.concatenate(a), np.concatenate(b)
            yield pd.DataFrame({"a": a[a != b], "b": b[a != b]})


def links_within(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``prints`` (distinct, column print) within ``radius`` bits."""
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(m)).alias("key"))
                       for i, m in enumerate(covering_masks(radius))])
    rows = prints.select("print", F.inline(tables))
    sizes = rows.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    # A bucket over BUCKET_BLOCK is cut into blocks by hash, and each pair of blocks is compared by itself.
    blocks = F.ceil(F.col("n") / BUCKET_BLOCK)
    own = F.pmod(F.xxhash64("print"), blocks)
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    buckets = rows.join(sizes, ["table", "key"]).select("table", "key", "print", F.inline(pairs)) \
        .groupBy("table", "key", "low", "high").agg(F.collect_list("print").alias("prints")).select("prints")
    return buckets.where(F.size("prints") > 1).mapInPandas(partial(_spanning_links, radius), "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) for every row; component_id is the smallest key of the row's group.

    Null and blank texts share the fingerprint zero and are linked like any other.  Repeated
    rows get the same group.  A row with a null key gets its group's smallest key, or null if
    no row of the group has one.
    """
    folder = new_run_folder(docs.sparkSession, "near-duplicates")
    plain = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = materialize(plain.mapInPandas(partial(_fingerprints, shingle), "doc_id long, print long"), f"{folder}/prints")
    # Exact copies and equal fingerprints fold into one row here, whatever their number.
    classes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), f"{folder}/classes")
    groups = connected_components(links_within(classes, radius), folder)
    grouped = classes.join(groups.withColumnRenamed("node", "print"), "print", "left") \
        .select("print", "first_id", F.coalesce("component", "print").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    member = grouped.join(smallest, "component").select("print", "component_id")
    return prints.join(member, "print").select(
        F.col("doc_id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(read_input(spark, folder, "documents"))
