"""Reading the raw input tables of the lake (one Parquet table per name in a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; columns not used later are pruned at the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
