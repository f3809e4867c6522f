"""A stream that parses JSON payloads with a schema that it infers and widens itself.

The schema of a running stream cannot change.  Every micro-batch is therefore checked before it is
written: if it brings a field or a type that does not fit, the widened schema is stored as the next
version and the stream stops.  Started again, it takes the same records from its checkpoint and
writes them by the new version, so none is lost or repeated.

Rows keep their payload's text.  Those written by an earlier version are parsed again from it when
read, so a value comes out as if the final schema had been known from the start.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryException

from strata.operators.schema import conform, widen
from strata.sources.messages import read_topic_stream
from strata.sources.payloads import infer_payload_type, is_object, parse_payload, storable
from strata.streaming.runner import drain, trigger_options
from strata.tables import FileSystem

POSITION = "topic string, partition int, offset bigint"


class InferredStream:
    """The typed silver table of a topic under ``path``, with its schema versions and checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.fs = FileSystem(spark, self.path)

    def versions(self) -> dict[int, T.StructType]:
        """Stored schemas by version."""
        names = [name for name, _ in self.fs.list_files(f"{self.path}/schemas")]
        return {int(n): T.StructType.fromJson(json.loads(self.fs.read_text(f"{self.path}/schemas/{n}"))) for n in names}

    def _write(self, records: DataFrame, batch_id: int) -> None:
        lines = records.select("topic", "partition", "offset", F.col("value").cast("string").alias("line"))
        lines = lines.where(F.is_valid_utf8("line") & is_object(F.col("line")))
        versions = self.versions()
        current = max(versions, default=0)
        schema = versions.get(current, T.StructType([]))
        wider = widen(schema, infer_payload_type(lines))
        if wider != schema:
            self.fs.write_text(f"{self.path}/schemas/{current + 1}", wider.json())
            if current:
                raise ValueError(f"payloads need schema version {current + 1}")
            current, schema = 1, wider
        # A batch that is repeated after a failure replaces what it wrote before.
        lines.withColumn("payload", parse_payload(F.col("line"), schema)).write.mode("overwrite") \
            .parquet(f"{self.path}/silver/version={current}/batch={batch_id}")

    def run(self, source: str, options: dict[str, str], source_path: str | None = None, mode: str = "available_now") -> int:
        """Take the records that have arrived, widening the schema as often as needed; how often the stream was started."""
        starts = 0
        while True:
            starts += 1
            before = max(self.versions(), default=0)
            query = (read_topic_stream(self.spark, source, options, source_path).writeStream.foreachBatch(self._write)
                     .option("checkpointLocation", f"{self.path}/_checkpoint").trigger(**trigger_options(mode)).start())
            try:
                drain(query)
                return starts
            except StreamingQueryException:
                if not before or max(self.versions()) == before:
                    raise

    def read(self, want: T.StructType | None = None) -> DataFrame:
        """Topic, partition, offset and the payload's fields: all of them, or those of ``want`` with its types."""
        versions = self.versions()
        last = max(versions, default=0)
        final = versions.get(last, T.StructType([]))
        want = want or storable(final)
        rows = self.spark.createDataFrame([], T.StructType([*T.StructType.fromDDL(POSITION), T.StructField("p", want)]))
        for version in sorted(int(d.partition("=")[2]) for d in self.fs.list_dirs(f"{self.path}/silver")):
            stored = self.spark.read.schema(T.StructType([*T.StructType.fromDDL(POSITION), T.StructField("line", T.StringType()),
                                                          T.StructField("payload", storable(versions[version]))])) \
                .option("recursiveFileLookup", "true").parquet(f"{self.path}/silver/version={version}")
            payload = F.col("payload") if version == last else parse_payload(F.col("line"), final)
            rows = rows.unionByName(stored.select("topic", "partition", "offset", conform(payload, storable(final), want).alias("p")))
        return rows.select("topic", "partition", "offset", "p.*")
