"""Text quality by a sparse ensemble of rules.

Shallow trees are grown on text statistics; every path from a root is a rule, a conjunction of
thresholds.  A lasso logistic regression over the rules keeps the few that matter, and these
become one Spark column expression, so scoring needs no model files and no Python.

Fitting uses at most about ``training_docs`` labelled rows.  Null and empty texts have zero
statistics and are scored like any other.  Without labels of both kinds, every row gets the
smoothed share of good labels.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.language import held_out
from strata.llm.textstats import with_text_statistics
from strata.session import new_run_folder
from strata.sources.inputs import read_input
from strata.tables import materialize

CONDITION = re.compile(r"^(\s*)(?:If|Else) \(feature (\d+) (<=|>) ([^)\s]+)\)", re.M)


def measures() -> dict[str, Column]:
    """What the rules look at, as expressions over ``with_text_statistics``."""
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return {
        "words": F.log1p(F.col("n_words").cast("double")),
        "word_length": per("word_chars", "n_words"),
        "symbols": per("n_symbols", "word_chars"),
        "capitals": per("n_upper", "word_chars"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "distinct_windows": per("n_distinct_windows", "n_words"),
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of (measure, operator, threshold) and its weight in the log odds of a good text."""

    conditions: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        met = F.lit(True)
        for measure, operator, threshold in self.conditions:
            met = met & (F.col(measure) <= threshold if operator == "<=" else F.col(measure) > threshold)
        return met


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        """Probability of a good text, over the columns of ``measures``."""
        odds = sum((F.when(r.column(), r.weight).otherwise(0.0) for r in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def paths(description: str, names: list[str]) -> list[Rule]:
    """The distinct paths of the trees in a model's printed form."""
    found: dict[tuple, None] = {}
    path: list[tuple[int, tuple[str, str, float]]] = []
    for indent, feature, operator, threshold in CONDITION.findall(description):
        while path and path[-1][0] >= len(indent):
            path.pop()
        path.append((len(indent), (names[int(feature)], operator, float(threshold))))
        found[tuple(c for _, c in path)] = None
    return [Rule(x) for x in found]


def fit(labelled: DataFrame, label: str, training_docs: int = 30_000, key: str = "doc_id", trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit on rows with the columns of ``measures`` and a 0/1 ``label``; rows without a label are left out.

    About ``training_docs`` of them are drawn by a hash of ``key``, copies like any other rows.
    """
    labelled = labelled.where(F.col(label).isin(0, 1))
    counts = {r[0]: r[1] for r in labelled.groupBy(F.col(label).cast("int")).count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        share = (counts.get(1, 0) + 1) / (total + 2)
        return RuleEnsemble((), math.log(share / (1 - share)))
    names = list(measures())
    share = int(1_000_000 * min(training_docs / total, 1.0))
    drawn = labelled.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share)
    rows = drawn.select(array_to_vector(F.array(*names)).alias("features"), F.col(label).cast("double").alias("label"), *names).persist()
    try:
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, subsamplingRate=0.7, seed=3).fit(rows)
        rules = paths(forest.toDebugString, names)
        if not rules:
            return RuleEnsemble((), math.log(counts[1] / counts[0]))
        met = rows.select(array_to_vector(F.array(*[r.column().cast("double") for r in rules])).alias("features"), "label")
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(met)
    finally:
        rows.unpersist()
    weighted = [Rule(r.conditions, float(w)) for r, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6]
    return RuleEnsemble(tuple(weighted), float(lasso.intercept))


def measured(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns with the text's measures, written once for fitting and scoring."""
    stats = with_text_statistics(docs.select(*keep, text), keep, text).select(*keep, *[c.alias(n) for n, c in measures().items()])
    return materialize(stats, new_run_folder(docs.sparkSession, "text-quality") + "/measures")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a third of the documents is held out from fitting."""
    docs = measured(read_input(spark, folder, "documents"), ["doc_id"]).withColumn("held_out", held_out("doc_id", 3, 1))
    labels = read_input(spark, folder, "labels").select("doc_id", "quality")
    model = fit(docs.where(~F.col("held_out")).join(labels, "doc_id"), "quality")
    scored = docs.select("doc_id", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
