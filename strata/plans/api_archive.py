"""Whole API responses, archived load by load as nested data whose schema grows.

Each load is stored with the schema inferred from it alone and never written again.  The merged
schema is stored beside the loads: structs merge field by field, also inside arrays.  Readers bring
every load to it, a null where a load has no such field.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.schema import conform, widen
from strata.plans.payments import api_pages
from strata.session import new_run_folder, use_utc
from strata.sources.payloads import infer_payload_type, parse_payload, storable
from strata.tables import FileSystem

RESPONSE = "request_id bigint, endpoint string, fetched_at timestamp, status int"
RECORD = ("struct<account_id:string, amount:string, created_at:string, currency:string, id:string, "
          "meta:struct<channel:string, retry:bigint>, status:string>")
BODY = f"struct<data:array<{RECORD}>, error:string, next_page:bigint, page:bigint>"


class ResponseArchive:
    """The loads under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.fs = FileSystem(spark, self.path)

    def schemas(self) -> dict[str, T.StructType]:
        """The body schema of every finished load."""
        names = [name for name, _ in self.fs.list_files(f"{self.path}/schemas")]
        return {n: T.StructType.fromJson(json.loads(self.fs.read_text(f"{self.path}/schemas/{n}"))) for n in names}

    def merged_schema(self) -> T.StructType:
        text = self.fs.read_text(f"{self.path}/merged_schema.json")
        return T.StructType.fromJson(json.loads(text)) if text else T.StructType([])

    def add(self, responses: DataFrame, load: str) -> None:
        """Store the responses of one load; a load of the same name is replaced."""
        schema = infer_payload_type(responses, "body")
        columns = T.StructType.fromDDL(RESPONSE).names
        body = parse_payload(F.col("body"), schema) if schema.fields else F.lit(None).cast("string")
        responses.select(*columns, body.alias("body")).write.mode("overwrite").parquet(f"{self.path}/loads/{load}")
        self.fs.write_text(f"{self.path}/schemas/{load}", schema.json())
        merged = T.StructType([])
        for _, known in sorted(self.schemas().items()):
            merged = widen(merged, known)
        self.fs.write_text(f"{self.path}/merged_schema.json", merged.json())

    def read(self, want: T.DataType | None = None) -> DataFrame:
        """All responses with the merged body schema, or with the fields and types of ``want``."""
        merged = self.merged_schema()
        rows = self.spark.createDataFrame([], T.StructType([*T.StructType.fromDDL(RESPONSE), T.StructField("body", want or storable(merged))]))
        alike: dict[str, list[str]] = {}
        for load, schema in self.schemas().items():
            alike.setdefault(schema.json(), []).append(load)
        for schema, loads in sorted(alike.items()):  # loads of one schema are read together
            schema = T.StructType.fromJson(json.loads(schema))
            stored = self.spark.read.schema(T.StructType([*T.StructType.fromDDL(RESPONSE), T.StructField("body", storable(schema))])) \
                .parquet(*[f"{self.path}/loads/{load}" for load in loads])
            body = conform(F.col("body"), schema, merged) if schema.fields else F.lit(None).cast(storable(merged))
            if want is not None:
                body = conform(body, merged, want)
            rows = rows.unionByName(stored.withColumn("body", body))
        return rows


def evolve_nested_api_archive(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Archive all API responses, those fetched on one UTC day as one load, and read them with one schema."""
    use_utc(spark)
    archive = ResponseArchive(spark, target or new_run_folder(spark, "api_archive"))
    pages = api_pages(spark, folder).withColumn("_day", F.to_date("fetched_at"))
    for day in [r[0] for r in pages.select("_day").distinct().orderBy("_day").collect()]:
        archive.add(pages.where(F.col("_day") == day), str(day))
    return archive.read(T.DataType.fromDDL(BODY))
