"""Numbered classifier versions, one of which is promoted for scoring jobs.

Every week a model is trained on all samples captured before it and judged on the samples of the
week itself, beside the promoted version; it is promoted if it does better.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from strata.functions.timefmt import week_start
from strata.plans.classifier import LABEL, accuracy, fit_logistic_regression, labelled, predict, score_table
from strata.session import new_run_folder, use_utc
from strata.tables import FileSystem, Table, scan_table, write_append

CLASSES = 3
VERSION_COLUMNS = ("version int, week_start date, n_train bigint, n_eval bigint, accuracy double, "
                   "champion_accuracy double, promoted boolean")


class ModelVersions:
    """Models under ``path``: each saved by its number, and a pointer to the promoted one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.fs = FileSystem(spark, self.path)

    def _folder(self, version: int) -> str:
        return f"{self.path}/models/{version}"

    def save(self, model: PipelineModel, version: int) -> None:
        model.write().overwrite().save(self._folder(version))

    def load(self, version: int) -> PipelineModel:
        return PipelineModel.load(self._folder(version))

    def promote(self, version: int) -> None:
        self.fs.write_text(f"{self.path}/promoted", str(version))

    def promoted(self) -> int | None:
        text = self.fs.read_text(f"{self.path}/promoted")
        return int(text) if text else None

    def score(self, samples: DataFrame) -> DataFrame:
        """Predictions of the promoted version for all samples with complete features."""
        version = self.promoted()
        if version is None:
            raise ValueError(f"no version is promoted in {self.path}")
        return score_table(self.load(version), samples)

    def record(self, rows: list[tuple]) -> None:
        write_append(self.spark.createDataFrame(rows, VERSION_COLUMNS), Table(f"{self.path}/versions"))


def train_weekly(samples: DataFrame, versions: ModelVersions) -> list[tuple]:
    """Train, judge, save and maybe promote a version for each week with samples, once all classes have been seen."""
    samples = samples.withColumn("_week", week_start(F.to_date("captured_at"))).persist(StorageLevel.MEMORY_AND_DISK)
    counts: dict = {}  # by week, the samples of each class
    for row in samples.groupBy("_week", LABEL).count().collect():
        counts.setdefault(row["_week"], {})[row[LABEL]] = row["count"]
    rows, seen = [], {}
    for week in sorted(counts):
        if len(seen) == CLASSES:
            version, n_train = len(rows) + 1, sum(seen.values())
            model = fit_logistic_regression(samples.where(F.col("_week") < week), n_train)
            versions.save(model, version)
            judged = samples.where(F.col("_week") == week)
            own = accuracy(predict(model, judged))
            champion = accuracy(predict(versions.load(versions.promoted()), judged)) if rows else None
            better = champion is None or own > champion
            if better:
                versions.promote(version)
            rows.append((version, week, n_train, sum(counts[week].values()), own, champion, better))
        for label, n in counts[week].items():
            seen[label] = seen.get(label, 0) + n
    samples.unpersist()
    versions.record(rows)
    return rows


def weekly_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every weekly version of the classifier with its accuracy beside that of the version promoted before."""
    use_utc(spark)
    versions = ModelVersions(spark, new_run_folder(spark, "model_versions"))
    train_weekly(labelled(spark, folder), versions)
    return scan_table(spark, Table(f"{versions.path}/versions"))
