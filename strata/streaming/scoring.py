"""Scoring arriving samples with a saved classifier, as a stream."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from strata.plans.classifier import score_table
from strata.streaming.runner import drain, trigger_options


def run_scoring_stream(spark: SparkSession, model_path: str, source_path: str, schema, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = 1, mode: str = "available_now") -> DataFrame:
    """Append a prediction for every arriving sample with complete features.

    The model is a fitted pipeline, so the stream applies the same transform as
    batch scoring; the checkpoint makes a restart score no sample twice.
    """
    model = PipelineModel.load(model_path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (score_table(model, reader.parquet(source_path)).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(**trigger_options(mode)).start(sink))
    drain(q)
    return spark.read.parquet(sink)
