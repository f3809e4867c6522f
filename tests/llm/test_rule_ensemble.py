import math
import operator
import os

from pyspark.sql import functions as F

from strata.llm.rule_ensemble import RuleEnsemble, fit, measured, paths, score_quality


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(folder + "/labels.parquet")
    got = score_quality(spark, folder)
    assert got.count() == spark.read.parquet(folder + "/documents.parquet").count()
    judged = got.join(labels, "doc_id").where("held_out").toPandas()
    good, bad = judged[judged.quality == 1].score, judged[judged.quality == 0].score
    ranked = sum((good > b).mean() + (good == b).mean() / 2 for b in bad) / len(bad)
    assert ranked > 0.9 and judged.score.between(0, 1).all()
    assert (judged.predicted == judged.quality).mean() > 0.93


def test_paths_of_printed_trees():
    printed = """Model
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0E-4)
      Predict: 0.0
     Else (feature 1 > 2.0E-4)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""
    a, b = ("a", "<=", 0.5), ("a", ">", 0.5)
    assert [r.conditions for r in paths(printed, ["a", "b"])] == [(a,), (a, ("b", "<=", 2e-4)), (a, ("b", ">", 2e-4)), (b,)]


def test_one_kind_of_label_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "w " * 30_000, None)], "doc_id long, text string, quality int")
    rows = measured(docs, ["doc_id", "quality"])
    model = fit(rows, "quality")
    assert model.rules == () and [round(r[0], 2) for r in rows.select(model.score()).collect()] == [0.75] * 3
    assert fit(rows.limit(0), "quality").rules == ()
    assert rows.select(RuleEnsemble((), 0.0).score().alias("s")).where(F.col("s") == 0.5).count() == 3


def test_scores_equal_the_rules_applied_row_by_row(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001") + "/documents.parquet").select("doc_id", "text")
    copies = docs.limit(5)
    rows = measured(docs.union(copies).withColumn("good", (F.length("text") % 3 > 0).cast("int")).withColumn("score", F.lit("clash")), ["doc_id", "good"])
    model = fit(rows, "good")
    compare = {"<=": operator.le, ">": operator.gt}
    scored = rows.withColumn("_score", model.score()).collect()
    assert len(scored) == docs.count() + 5
    for row in scored:
        odds = model.intercept + sum(r.weight for r in model.rules if all(compare[op](row[name], limit) for name, op, limit in r.conditions))
        assert math.isclose(row["_score"], 1 / (1 + math.exp(-odds)), rel_tol=1e-9)
