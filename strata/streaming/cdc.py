"""Applying a change log as a stream: every micro-batch is merged into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.operators.merge import ChangeTable, MergeTable
from strata.streaming.runner import drain, trigger_options


def run_merge_stream(spark: SparkSession, source_path: str, schema: StructType, table: ChangeTable | MergeTable, checkpoint: str,
                     max_files_per_trigger: int | None = None, mode: str = "available_now") -> DataFrame | None:
    """Merge each arriving batch of changes into ``table`` (latest change per key wins).

    The merge is idempotent, so a batch replayed after a failure or restart leaves the
    table as it was; the checkpoint records which files were merged.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(source_path).writeStream.foreachBatch(lambda batch, _id: table.merge(batch))
         .option("checkpointLocation", checkpoint).trigger(**trigger_options(mode)).start())
    drain(q)
    return table.read()
