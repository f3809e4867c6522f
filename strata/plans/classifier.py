"""A three-class classifier on labelled feature samples, trained and applied with MLlib.

Training rows are those with a label and all four features.  A row is held out
for testing when (first 8 hex digits of md5('42:' + sample_id)) mod 100 < 25,
which does not depend on partitioning.  The model is a multinomial logistic
regression with an intercept on unscaled features, minimising the summed
log-loss plus ||w||^2 / (2C): in MLlib's averaged form that is an L2 penalty
``regParam = 1 / (C * n_train)`` with standardization off.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from strata.functions.hashing import md5_bucket
from strata.session import new_run_folder
from strata.sources.inputs import read_input
from strata.tables import Table, scan_table, write_append, write_overwrite

FEATURES = ["f0", "f1", "f2", "f3"]
LABEL = "label"
RUN_COLUMNS = ("run_id string, model_type string, c double, n_train bigint, n_test bigint, accuracy double, "
               "model_path string, created_at timestamp")


def feature_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "feature_samples")


def complete_features(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def split_train_test(df: DataFrame, key: str = "sample_id", test_percent: int = 25, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Seeded hash split: the same rows are held out on every run and layout."""
    b = md5_bucket(F.col(key), seed, 100)
    return df.where(b >= test_percent), df.where(b < test_percent)


def assemble_features(features: list[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features")


def fit_logistic_regression(train: DataFrame, n_train: int, c: float = 1.0, max_iter: int = 200,
                            features: list[str] = FEATURES, label: str = LABEL) -> PipelineModel:
    lr = LogisticRegression(featuresCol="features", labelCol=label, family="multinomial", maxIter=max_iter,
                            regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, tol=1e-9)
    return Pipeline(stages=[assemble_features(features), lr]).fit(train)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Predicted class (int) and its probability."""
    scored = model.transform(df)
    pred = F.col("prediction").cast("int")
    prob = F.element_at(vector_to_array(F.col("probability")), pred + 1)
    return scored.withColumn("prediction", pred).withColumn("probability", prob)


def accuracy(scored: DataFrame, label: str = LABEL) -> float:
    v = scored.agg(F.avg((F.col(label) == F.col("prediction")).cast("double"))).first()[0]
    return float(v) if v is not None else 0.0


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return complete_features(feature_samples(spark, folder)).where(F.col(LABEL).isNotNull())


def fit_and_score(train: DataFrame, test: DataFrame, n_train: int, root: str, c: float = 1.0, max_iter: int = 200) -> dict:
    """Fit on ``train``, score ``test``, save the model; the run's record as a dict."""
    model = fit_logistic_regression(train, n_train, c, max_iter)
    scored = predict(model, test)
    acc_row = scored.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col(LABEL) == F.col("prediction")).cast("double")).alias("a")).first()
    run_id = uuid.uuid4().hex
    path = f"{root}/models/{run_id}"
    model.write().overwrite().save(path)
    return {"run_id": run_id, "model_type": "LogisticRegression", "c": float(c), "n_train": int(n_train),
            "n_test": int(acc_row["n"]), "accuracy": float(acc_row["a"] or 0.0), "model_path": path,
            "created_at": datetime.datetime.now(datetime.timezone.utc)}


def record_runs(spark: SparkSession, runs: list[dict], root: str) -> None:
    """Append run records to the runs table (one write for all of them)."""
    keys = ("run_id", "model_type", "c", "n_train", "n_test", "accuracy", "model_path", "created_at")
    write_append(spark.createDataFrame([tuple(r[k] for k in keys) for r in runs], RUN_COLUMNS), Table(f"{root}/runs"))


def train_and_record(df: DataFrame, root: str, c: float = 1.0, max_iter: int = 200) -> dict:
    """Split, fit, score the held-out rows, save the model and append the run to the runs table."""
    train, test = split_train_test(df)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    run = fit_and_score(train, test, train.count(), root, c, max_iter)
    train.unpersist()
    record_runs(df.sparkSession, [run], root)
    return run


def train_record_classifier(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "classifier")
    run = train_and_record(labelled(spark, folder), root)
    return scan_table(spark, Table(f"{root}/runs")).where(F.col("run_id") == run["run_id"]).select(
        "run_id", "model_type", "n_train", "n_test", "accuracy", "model_path")


def latest_model_path(spark: SparkSession, runs: Table) -> str:
    """Model path of the most recent run recorded in the runs table."""
    return scan_table(spark, runs).orderBy(F.col("created_at").desc(), F.col("run_id").desc()).select("model_path").first()[0]


def score_table(model: PipelineModel, samples: DataFrame) -> DataFrame:
    return predict(model, complete_features(samples)).select("sample_id", "prediction", "probability")


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train (as the training job does), then load the model by its path in the runs table and
    score every sample with complete features into a scored table."""
    root = new_run_folder(spark, "scoring")
    train_and_record(labelled(spark, folder), root)
    model = PipelineModel.load(latest_model_path(spark, Table(f"{root}/runs")))
    out = Table(f"{root}/scored")
    write_overwrite(score_table(model, feature_samples(spark, folder)), out)
    return scan_table(spark, out)


def confusion_matrix(scored: DataFrame, classes: int = 3, label: str = LABEL) -> DataFrame:
    counts = scored.groupBy(F.col(label).cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("count"))
    spark = scored.sparkSession
    grid = spark.range(classes * classes).select((F.col("id") / classes).cast("int").alias("label"),
                                                 (F.col("id") % classes).cast("int").alias("prediction"))
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def classifier_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "confusion")
    data = labelled(spark, folder)
    run = train_and_record(data, root)
    _, test = split_train_test(data)
    return confusion_matrix(predict(PipelineModel.load(run["model_path"]), test))


def regularization_sweep(spark: SparkSession, folder: str, cs=(0.01, 0.1, 1.0, 10.0, 100.0), parallelism: int = 5) -> DataFrame:
    """Train at each penalty strength (fits run concurrently), record and save every run, and mark
    the best held-out accuracy (ties to the smaller C)."""
    from concurrent.futures import ThreadPoolExecutor

    root = new_run_folder(spark, "sweep")
    train, test = split_train_test(labelled(spark, folder))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    n_train = train.count()
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        runs = list(pool.map(lambda c: fit_and_score(train, test, n_train, root, c), cs))
    train.unpersist()
    record_runs(spark, runs, root)
    best = sorted(runs, key=lambda r: (-r["accuracy"], r["c"]))[0]["c"]
    rows = [(r["c"], r["accuracy"], r["n_test"], r["c"] == best) for r in runs]
    return spark.createDataFrame(rows, "c double, accuracy double, n_test bigint, best boolean")
