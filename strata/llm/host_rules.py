"""Quality rules whose strictness follows how a document's host behaves.

Rules fail documents one by one; failures are then counted per host.  A host with few
documents says little about itself, so its failure rate is shrunk towards that of all
hosts with a beta prior fitted to their rates.  The host verdicts go back to the documents:

* a host that fails almost always is blocked, with all its documents;
* where a rule fails often enough to be a habit of the host, its failures count;
* where failures are rare exceptions, they are forgiven.

Null texts count as empty, a null host is a host of its own, repeated rows are judged
(and counted) each, and an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.textstats import with_text_statistics
from strata.session import new_run_folder
from strata.sources.inputs import read_input
from strata.tables import materialize


@dataclass(frozen=True)
class HostPolicy:
    """Shrunk failure rates from which a rule counts on a host, and from which a host is blocked."""

    enforce_from: float = 0.005
    block_from: float = 0.9


def document_rules() -> dict[str, Column]:
    """Named failure conditions over the columns of ``with_text_statistics``."""
    return {
        "symbols": 20 * F.col("n_symbols") > F.col("word_chars"),
        "capitals": 4 * F.col("n_upper") > F.col("word_chars"),
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "repeated_words": 10 * F.col("n_repeat_words") > 3 * F.col("n_words"),
        "long_words": F.col("word_chars") > 12 * F.col("n_words"),
    }


def host_rates(failures: DataFrame, host: str, rules: list[str]) -> DataFrame:
    """One row per host: documents, and per rule the shrunk failure rate ``<rule>_rate``.

    The prior is Beta(m s, (1 - m) s): m is the rate over all documents, and s follows from
    how much more the hosts' rates vary than chance explains.
    """
    hosts = failures.groupBy(host).agg(F.count("*").alias("n"), *[F.sum(F.col(r).cast("long")).alias(r) for r in rules])
    moments = [F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"), F.count("*").alias("hosts")]
    for r in rules:
        moments += [F.sum(r).alias(r), F.sum(F.col(r) * F.col(r) / F.col("n")).alias(f"{r}_sq")]
    total = hosts.agg(*moments).first()
    priors = {r: beta_prior(total["n"] or 0, total["nn"] or 0, total["hosts"], total[r] or 0, total[f"{r}_sq"] or 0.0) for r in rules}
    return hosts.select(host, F.col("n").alias("host_docs"), *[
        ((F.col(r) + priors[r][0]) / (F.col("n") + priors[r][0] + priors[r][1])).alias(f"{r}_rate") for r in rules])


def beta_prior(n: int, sum_n_squared: int, hosts: int, failed: int, weighted_squares: float) -> tuple[float, float]:
    """Alpha and beta by moments; ``weighted_squares`` is the sum over hosts of failures squared / documents."""
    if n == 0:
        return 0.5, 0.5
    mean = min(max(failed / n, 1 / (n + 2)), 1 - 1 / (n + 2))
    spread = weighted_squares - n * mean * mean - (hosts - 1) * mean * (1 - mean)
    between = spread / max(n - sum_n_squared / n, 1.0)
    # Rates that vary no more than chance allows: the prior weighs as much as an average host.
    strength = mean * (1 - mean) / between - 1 if between > 0 else n / hosts
    strength = min(max(strength, 1.0), max(n / hosts, 1.0))
    return mean * strength, (1 - mean) * strength


def judge_by_host(docs: DataFrame, host: str = "source", key: str = "doc_id", text: str = "text",
                  policy: HostPolicy = HostPolicy()) -> DataFrame:
    """``key``, ``host``, text statistics, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``base_failed`` marks texts of under 50 words or with over half of their words in repeated
    three-word windows; these go on every host.
    """
    spark = docs.sparkSession
    rules = document_rules()
    plain = docs.select(F.col(key).alias("_key"), F.col(host).alias("_host"), F.col(text).alias("_body"))
    stats = with_text_statistics(plain, ["_key", "_host"], "_body")
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    failures = stats.select("*", base.alias("base_failed"), *[c.alias(f"_{r}") for r, c in rules.items()])
    # Texts are read once; counting hosts and judging documents both use the narrow copy.
    failures = materialize(failures.withColumn("_any", F.col("base_failed") | F.greatest(*[F.col(f"_{r}") for r in rules])),
                           new_run_folder(spark, "host-quality") + "/failures")
    marks = ["_any", *[f"_{r}" for r in rules]]
    rates = host_rates(failures, "_host", marks).withColumnRenamed("_host", "_rated")
    counted = F.greatest(*[F.col(f"_{r}") & (F.col(f"_{r}_rate") >= policy.enforce_from) for r in rules])
    blocked = F.col("_any_rate") >= policy.block_from
    joined = failures.join(rates, F.col("_host").eqNullSafe(F.col("_rated")))
    return joined.select(
        F.col("_key").alias(key), F.col("_host").alias(host), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~blocked & ~counted).alias("kept"),
        F.col("_any_rate").alias("host_failure_rate"))


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its statistics and the verdict of the rules on its source."""
    return judge_by_host(read_input(spark, folder, "documents").select("doc_id", "source", "text"))
