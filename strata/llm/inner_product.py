"""Exact top-k inner products by norm-bucketed retrieval.

Candidates are grouped by vector length.  A query needs a bucket only if the k-th best product
it has so far can be reached with the bucket's longest vector; the cosine that this takes is the
bucket's local threshold.  At a low threshold candidates are scanned by length down to the
shortest that can still qualify; at a high one, those whose coordinate on the query's largest
axis makes the cosine impossible are left out first.  Products of the rest are computed exactly.

Vectors that are null or hold a null or non-finite component take no part; shorter vectors
count as padded with zeros.  Rows with the query's own id are not its candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import new_run_folder
from strata.sources.inputs import read_input
from strata.tables import materialize

#: Vectors in a block of candidates, queries in a block, and the longest vectors that give first thresholds.
BLOCK, QUERY_BLOCK, SEEDS = 4096, 1024, 512
#: Width of a length bucket as a share of the length.
BUCKET_RATIO = 1.05
#: Local cosine threshold from which coordinates are checked.
COORDINATE_FROM = 0.5


def scaled_vectors(table: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """(vec_id, vector, norm) with components floor(scale * x) as bigint, for usable vectors."""
    whole = F.transform(vector, lambda x: x.cast("double"))
    usable = F.col("v").isNotNull() & F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = table.select(F.col(key).cast("long").alias("vec_id"), whole.alias("v")).where(usable) \
        .select("vec_id", F.transform("v", lambda x: F.floor(x * scale)).alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    return scaled.withColumn("norm", F.sqrt(squares))


def products(matrix: np.ndarray, vector: np.ndarray, largest: float) -> np.ndarray:
    """Exact integer products: floating point while every sum fits its 53 bits, else 64-bit integers."""
    if largest < 2.0**52:
        return (matrix.astype(np.float64) @ vector.astype(np.float64)).astype(np.int64)
    return matrix @ vector


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def search_bucket(query: np.ndarray, query_norm: float, own: int, floor: float, k: int, ids: np.ndarray,
                  vectors: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the bucket's k best candidates of at least ``floor``; rows are sorted by falling norm."""
    keep = slice(None)
    if np.isfinite(floor) and query_norm > 0 and norms[0] > 0:
        slack = 1e-9 * (1 + abs(floor))
        local = (floor - slack) / (query_norm * norms[0])
        if local > 1:
            return ids[:0], ids[:0]
        if local >= COORDINATE_FROM:
            axis = int(np.abs(query).argmax())
            q = query[axis] / query_norm
            reach = np.sqrt(max(0.0, (1 - local * local) * (1 - q * q)))
            share = vectors[:, axis] / np.maximum(norms, 1.0)
            # A cosine of local or more leaves a unit vector this far from q on the axis.
            keep = np.flatnonzero((share >= q * local - reach - 1e-9) if q > 0 else (share <= q * local + reach + 1e-9))
        elif local > 0:
            keep = slice(0, int(np.searchsorted(-norms, -(floor - slack) / query_norm, side="right")))
    ids, vectors = ids[keep], vectors[keep]
    scores = products(vectors, query, query_norm * (norms[0] + 1))
    good = np.flatnonzero((ids != own) & (scores >= floor))
    good = good[best(ids[good], scores[good], k)]
    return ids[good], scores[good]


def _with_floor(k: int, seed_ids: np.ndarray, seeds: np.ndarray, seed_norms: np.ndarray, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the k-th best product with the seeds: no lower score can be in the result."""
    for batch in batches:
        floors = []
        for own, vector, norm in zip(batch["vec_id"], batch["vector"], batch["norm"]):
            _, scores = search_bucket(np.asarray(vector, np.int64), norm, own, -np.inf, k, seed_ids, seeds, seed_norms) if len(seeds) else ([], [])
            floors.append(float(scores[-1]) if len(scores) == k else -np.inf)
        yield batch.assign(floor=floors)


def _search(k: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            ids, norms = np.asarray(row.ids, np.int64), np.asarray(row.norms)
            order = np.argsort(-norms, kind="stable")
            ids, norms = ids[order], norms[order]
            vectors = np.asarray(row.vectors, np.int64).reshape(len(ids), -1)[order]
            queries = np.asarray(row.query_vectors, np.int64).reshape(len(row.query_ids), -1)
            found = []
            for own, query, norm, floor in zip(row.query_ids, queries, row.query_norms, row.floors):
                hits, scores = search_bucket(query, norm, own, floor, k, ids, vectors, norms)
                found.append(pd.DataFrame({"query_id": own, "vec_id": hits, "score": scores}))
            yield pd.concat(found)


def _blocks(vectors: DataFrame, block: Column, prefix: str, *more: str) -> DataFrame:
    """One row per block with its vectors end to end."""
    names = ["vec_id", "norm", "vector", *more]
    rows = vectors.groupBy(block.alias(f"{prefix}block")).agg(F.collect_list(F.struct(*names)).alias("r"))
    return rows.select(f"{prefix}block", F.col("r.vec_id").alias(f"{prefix}ids"), F.col("r.norm").alias(f"{prefix}norms"),
                       F.flatten("r.vector").alias(f"{prefix}vectors"), *[F.col(f"r.{m}").alias(f"{m}s") for m in more])


def top_products(table: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
                 scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best candidates among all rows for each row where ``is_query``.

    ``is_query`` is a condition over the column vec_id.
    """
    spark = table.sparkSession
    folder = new_run_folder(spark, "top-products")
    vectors = materialize(scaled_vectors(table, key, vector, scale), f"{folder}/vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    longest = padded.orderBy(F.col("norm").desc(), "vec_id").limit(SEEDS).collect()
    seeds = [np.array([r[c] for r in longest], t) for c, t in (("vec_id", np.int64), ("vector", np.int64), ("norm", float))]

    queries = padded.where(is_query)
    query_blocks = queries.count() // QUERY_BLOCK + 1
    queries = queries.mapInPandas(partial(_with_floor, k, *seeds), "vec_id long, vector array<long>, norm double, floor double")
    queries = _blocks(queries, F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)), "query_", "floor")

    bucket = F.floor(F.log(F.greatest("norm", F.lit(1.0))) / float(np.log(BUCKET_RATIO)))
    bucketed = padded.withColumn("bucket", bucket)
    sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / BLOCK))
    candidates = _blocks(bucketed.join(sizes, "bucket"), F.struct("bucket", part.alias("part")), "")
    # The query set meets every candidate block: each block goes to every block of queries by key.
    pairs = candidates.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))) \
        .withColumn("query_block", F.col("query_block").cast("long")).join(queries, "query_block") \
        .select("ids", "norms", "vectors", "query_ids", "query_norms", "query_vectors", "floors")
    found = pairs.repartition(max(spark.sparkContext.defaultParallelism, 1)).mapInPandas(partial(_search, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest products for every hundredth embedding."""
    return top_products(read_input(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
