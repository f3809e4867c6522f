"""The streaming medallion: topic -> bronze -> silver -> gold, three chained streaming queries.

* bronze: topic records of one topic, value decoded as text, the record
  timestamp, and ``ingested_at`` (one value per micro-batch); appended;
* silver: bronze rows whose value is not null, read from bronze as a stream; appended;
* gold: silver rows counted per tumbling window, republished whole after every
  batch (complete mode) as numbered snapshots.

Each layer has its own checkpoint, so a restart resumes every layer where it
stopped without losing or double counting a record.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.operators.snapshots import SnapshotTable
from strata.sources.messages import read_topic_stream
from strata.streaming.runner import BatchMetrics, complete_snapshot_sink, run_beside, run_in_order, run_together, start_with_partitions, trigger_options

BRONZE_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])


@dataclass(frozen=True)
class StreamLayers:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    def checkpoint(self, layer: str) -> str:
        return f"{self.root}/_checkpoints/{layer}"


def bronze_stream(records: DataFrame, topic: str) -> DataFrame:
    """Records of ``topic`` with the value decoded (invalid bytes kept) and an ingest time."""
    return (records.where(F.col("topic") == topic)
            .select(F.col("value").cast("string").alias("value"), "timestamp")
            .withColumn("ingested_at", F.current_timestamp()))


def silver_stream(bronze: DataFrame) -> DataFrame:
    return bronze.filter("value IS NOT NULL")


def tumbling_counts(df: DataFrame, time_col: str, duration: str = "5 minutes") -> DataFrame:
    """Rows per tumbling window [start, end) of ``time_col``; empty windows are not emitted."""
    return df.groupBy(F.window(time_col, duration).alias("w")).agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")


def observed(df: DataFrame, layer: str, observe: bool) -> DataFrame:
    """Attach per-batch row and null-value counters to a layer (reported in the query progress)."""
    if not observe:
        return df
    return df.observe(f"{layer}_metrics", F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("value").isNull()).alias("null_values"))


def layer_starters(spark: SparkSession, source: str, source_options: dict[str, str], layers: StreamLayers, topic: str,
                   source_path: str | None, duration: str, clock: str | None, mode: str, state_partitions: int | None,
                   observe: bool) -> tuple[dict[str, StreamingQuery], list[Callable[[], StreamingQuery]]]:
    """Functions that start bronze, silver and gold; the dict names the queries of the first two once started."""
    started = {}
    trig = trigger_options(mode)
    for p in (layers.bronze, layers.silver):
        spark.createDataFrame([], BRONZE_SCHEMA).write.mode("append").parquet(p)

    def start_bronze():
        records = read_topic_stream(spark, source, source_options, source_path)
        started["bronze"] = (observed(bronze_stream(records, topic), "bronze", observe).writeStream.format("parquet")
                             .outputMode("append").option("checkpointLocation", layers.checkpoint("bronze"))
                             .trigger(**trig).start(layers.bronze))
        return started["bronze"]

    def start_silver():
        silver = silver_stream(spark.readStream.schema(BRONZE_SCHEMA).parquet(layers.bronze))
        started["silver"] = (observed(silver, "silver", observe).writeStream.format("parquet").outputMode("append")
                             .option("checkpointLocation", layers.checkpoint("silver")).trigger(**trig).start(layers.silver))
        return started["silver"]

    def start_gold():
        silver = spark.readStream.schema(BRONZE_SCHEMA).parquet(layers.silver)
        if clock is None:
            silver = silver.withColumn("ts", F.current_timestamp())
        counts = tumbling_counts(silver, clock or "ts", duration)
        sink = complete_snapshot_sink(SnapshotTable(spark, layers.gold))
        return start_with_partitions(spark, state_partitions, lambda: (
            counts.writeStream.outputMode("complete").foreachBatch(sink)
            .option("checkpointLocation", layers.checkpoint("gold")).trigger(**trig).start()))

    return started, [start_bronze, start_silver, start_gold]


def run_stream_medallion(spark: SparkSession, source: str, source_options: dict[str, str], layers: StreamLayers,
                         topic: str = "ops-events", source_path: str | None = None, duration: str = "5 minutes",
                         clock: str | None = "timestamp", mode: str = "available_now",
                         state_partitions: int | None = None, observe: bool = False, timeout: float | None = None) -> list[tuple]:
    """Run the three layers; with ``available_now`` they drain in order bronze, silver, gold.

    With any other mode they run at the same time until one ends, or for ``timeout`` seconds.

    ``clock`` names the column gold windows by (the record timestamp by default);
    ``None`` uses the wall-clock time at which each batch is processed.
    ``state_partitions`` sets the partition count of gold's window state on its first start.
    With ``observe``, bronze and silver count rows and null values per micro-batch while
    they write; the counts are returned as (layer, batch id, rows, null values).
    """
    started, starters = layer_starters(spark, source, source_options, layers, topic, source_path, duration, clock, mode, state_partitions, observe)

    def run():
        if mode == "available_now":
            run_in_order(starters)
        else:
            run_together(starters, timeout)

    if not observe:
        run()
        return []
    metrics = BatchMetrics()
    spark.streams.addListener(metrics)
    try:
        run()
        return [(layer, batch, int(m["rows"]), int(m["null_values"]))
                for layer in ("bronze", "silver") for batch, m in metrics.of(started[layer], f"{layer}_metrics")]
    finally:
        spark.streams.removeListener(metrics)


def run_live_medallion(spark: SparkSession, source: str, source_options: dict[str, str], layers: StreamLayers,
                       meanwhile: list[Callable[[], object]], topic: str = "ops-events", source_path: str | None = None,
                       duration: str = "5 minutes", clock: str | None = "timestamp", every: str = "1 second",
                       state_partitions: int | None = None) -> list:
    """Run the three layers side by side while the jobs of ``meanwhile`` run one after another; returns their results.

    The layers stop once the jobs are done and every record that has arrived by then has passed all
    three.  If a layer or a job fails, the layers stop and the failure is raised; other streams of
    the session are left alone.
    """
    starters = layer_starters(spark, source, source_options, layers, topic, source_path, duration, clock, f"every {every}", state_partitions, False)[1]
    return run_beside(starters, meanwhile)


def read_gold(spark: SparkSession, layers: StreamLayers) -> DataFrame:
    snaps = SnapshotTable(spark, layers.gold)
    if snaps.latest_at_or_before(None) is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, count bigint")
    return snaps.read_as_of(None).drop("snapshot_id")
