"""Mixing sources by temperature, realised as whole passes over permuted blocks.

A source's weight is its token share raised to an exponent between 1 (natural shares) and 0
(equal shares).  The exponent is found by bisection: the smallest that keeps the repetition of
every source within a limit, or the one that gives the weights a target entropy.  A token budget
turns weights into passes: whole passes over a source, then part of one, which takes the
source's blocks in a permuted order until its budget is used up; the block where that happens
is cut at a document.

Without a budget, the smallest one is taken that uses every document at least once, so
nothing is dropped.  Null texts count as empty and a null source is a source of its own;
empty documents weigh nothing and are in every pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.textstats import words_of
from strata.session import new_run_folder
from strata.sources.inputs import read_input
from strata.tables import materialize

#: Blocks that a source is dealt into.
BLOCKS = 1024
#: Exponents tried in one pass over the sources' totals.
TRIED = 15


def mixing_exponent(totals: DataFrame, max_repetition: float | None, entropy: float | None) -> float:
    """Bisect the exponent over ``totals`` (column tokens, one row per source).

    ``entropy`` is in nats.  Repetition is how many times more often the rarest source's
    tokens are used than the largest one's.  Each pass over the totals tries several exponents.
    """
    low, high = 0.0, 1.0
    sums = totals.where("tokens > 0")
    for _ in range(8):
        tries = [low + (high - low) * (i + 1) / (TRIED + 1) for i in range(TRIED)]
        power = [F.exp(F.log("tokens") * a) for a in tries]
        row = sums.agg(F.min("tokens"), F.max("tokens"), *[F.sum(p) for p in power],
                       *[F.sum(p * F.log("tokens")) for p in power]).first()
        if row[0] is None:
            return 1.0

        def too_flat(i: int) -> bool:
            """Whether the exponent must grow beyond the i-th try."""
            if entropy is not None:
                total, logs = row[2 + i], row[2 + TRIED + i]
                return math.log(total) - tries[i] * logs / total > entropy
            return (row[1] / row[0]) ** (1 - tries[i]) > max_repetition

        beyond = [a for i, a in enumerate(tries) if too_flat(i)]
        low, high = (max(beyond) if beyond else low), min([a for a in tries if a not in beyond], default=high)
    return high


def mix_sources(docs: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text", max_repetition: float = 2.0,
                entropy: float | None = None, budget: int | None = None, seed: int = 1) -> DataFrame:
    """``docs`` with one row for each use of a document, and the pass in ``_pass`` (0 is the first).

    Documents are dealt into blocks by a hash of their key, so rows that repeat a key stay together.
    """
    folder = new_run_folder(docs.sparkSession, "mixing")
    place = F.xxhash64(F.lit(seed), F.col(key))
    block, within = F.pmod(place, F.lit(BLOCKS)), F.shiftrightunsigned(place, 10)
    narrow = docs.select(F.col(source).alias("_source"), block.alias("_block"), within.alias("_within"), F.size(words_of(F.col(text))).alias("tokens"))
    narrow = materialize(narrow, f"{folder}/tokens")
    blocks = narrow.groupBy("_source", "_block").agg(F.sum("tokens").alias("tokens"))
    totals = materialize(blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens")), f"{folder}/totals")

    exponent = mixing_exponent(totals, max_repetition, entropy)
    # Uses of a source's tokens per token of the budget's unit: weight / tokens.
    use = F.exp(F.log("tokens") * (exponent - 1))
    least, spent = totals.where("tokens > 0").agg(F.min(use), F.sum(use * F.col("tokens"))).first()
    scale = (budget / spent if budget is not None else 1 / least) if least else 1.0
    passes = F.when(F.col("tokens") > 0, F.round(use * scale, 9)).otherwise(1.0)
    plan = totals.select(F.col("_source").alias("_planned"), F.floor(passes).alias("_whole"), ((passes - F.floor(passes)) * F.col("tokens")).alias("_rest"))

    # The partial pass: permuted blocks while they fit, then documents of the next block while they fit.
    permuted = Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(seed), "_source", "_block"), "_block")
    reached = blocks.withColumn("_until", F.sum("tokens").over(permuted)).join(plan, F.col("_source").eqNullSafe(F.col("_planned"))) \
        .select("_source", "_block", "_until", "_whole", "_rest", (F.col("_until") - F.col("tokens")).alias("_from"))
    cut = reached.where("_from < _rest and _until > _rest").select(F.col("_source").alias("_s"), F.col("_block").alias("_b"), "_from", "_rest")
    inside = narrow.join(cut, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
    running = F.sum("tokens").over(Window.partitionBy("_s", "_b").orderBy("_within"))
    last = inside.withColumn("_until", F.col("_from") + running).where("_until <= _rest") \
        .groupBy("_s", "_b").agg(F.max("_within").alias("_last"))
    verdict = reached.join(last, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")), "left").select(
        F.col("_source").alias("_of"), F.col("_block").alias("_at"), "_whole",
        F.when(F.col("_until") <= F.col("_rest"), F.lit((1 << 62))).otherwise(F.coalesce("_last", F.lit(-1))).alias("_last"))
    verdict = materialize(verdict, f"{folder}/plan")

    uses = F.col("_whole") + (within <= F.col("_last")).cast("long")
    joined = docs.join(verdict, F.col(source).eqNullSafe(F.col("_of")) & (block == F.col("_at"))).withColumn("_uses", uses).where("_uses > 0")
    return joined.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(0).cast("long"), F.col("_uses") - 1)).alias("_pass"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents to read, with repeats: (doc_id, source, pass)."""
    docs = read_input(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", F.col("_pass").alias("pass"))
