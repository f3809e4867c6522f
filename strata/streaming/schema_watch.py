"""Parsing a stream's JSON payloads with a stored, inferred schema, restarting on a new schema.

A streaming query's schema is fixed when it starts.  The payload schema is
inferred in batch over stored values (``plans.topic.payload_schema_report``) and
stored as JSON; the stream parses with it, and is restarted from its checkpoint
when the stored schema changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.tables import FileSystem


def store_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    FileSystem(spark, path).write_text(path, schema.json())


def load_schema(spark: SparkSession, path: str) -> T.StructType:
    text = FileSystem(spark, path).read_text(path)
    if text is None:
        raise FileNotFoundError(path)
    return T.StructType.fromJson(__import__("json").loads(text))


def parse_payload(df: DataFrame, schema: T.StructType, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus the payload's fields parsed with ``schema`` (null where absent)."""
    parsed = F.from_json(F.col(col).cast("string"), schema)
    return df.select(*keep, parsed.alias("_p")).select(*keep, *[F.col(f"_p.`{f.name}`").alias(f.name) for f in schema.fields])


class SchemaWatchedStream:
    """A stream started with the stored schema and restarted when that schema changes."""

    def __init__(self, spark: SparkSession, schema_path: str, start: Callable[[T.StructType], StreamingQuery]):
        self.spark = spark
        self.schema_path = schema_path
        self.start_fn = start
        self.schema = load_schema(spark, schema_path)
        self.query = start(self.schema)

    def check(self) -> bool:
        """Restart with the stored schema if it changed; True when a restart happened."""
        current = load_schema(self.spark, self.schema_path)
        if current == self.schema:
            return False
        if self.query.isActive:
            self.query.stop()
        self.schema = current
        self.query = self.start_fn(current)
        return True
