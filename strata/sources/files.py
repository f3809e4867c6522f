"""Plain file sources: CSV with a header, JSON lines, and text lines with their file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV files with a header; without a schema every column is a string (no inference)."""
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON-lines files; the schema is inferred over all lines unless given.

    Lines that do not parse are kept in ``_corrupt_record``.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of the files under ``path`` with the file each came from."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def land_csv(spark: SparkSession, source: str, target: str, required: list[str]) -> DataFrame:
    """CSV files with headers -> rows whose ``required`` columns are not null -> Parquet (replaced)."""
    df = scan_csv(spark, source)
    for c in required:
        df = df.where(F.col(c).isNotNull())
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def profile_partitions(spark: SparkSession, path: str, partition_cols: list[str], fmt: str = "parquet") -> DataFrame:
    """Rows and files per discovered partition of a partitioned folder, as a crawler reports them."""
    df = spark.read.format(fmt).load(path)
    return df.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_distinct(F.col("_metadata.file_path")).alias("files"))
