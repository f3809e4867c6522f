"""Schemas that grow with later loads (all payloads are made up for the tests)."""

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.schema import evolve_schema
from strata.plans.api_archive import BODY, ResponseArchive, evolve_nested_api_archive
from strata.sources.messages import MESSAGE_SCHEMA
from strata.streaming.inferred import InferredStream


def test_structs_merge_field_by_field(spark):
    one = spark.sql("select named_struct('a', 1, 'b', array(named_struct('x', 1))) s")
    two = spark.sql("select named_struct('a', 1.5d, 'b', array(named_struct('y', 'u')), 'c', true) s")
    rows = evolve_schema(one, two)
    assert rows.schema["s"].dataType.simpleString() == "struct<a:double,b:array<struct<x:int,y:string>>,c:boolean>"
    assert [r.s.asDict(True) for r in rows.collect()] == [
        {"a": 1.0, "b": [{"x": 1, "y": None}], "c": None}, {"a": 1.5, "b": [{"x": None, "y": "u"}], "c": True}]


def arrive(spark, folder, values, offset):
    rows = [(None, bytearray(v, "utf-8") if v is not None else None, "t", 0, offset + i, None, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_stream_takes_up_fields_and_types(spark, tmp_path):
    stream = InferredStream(spark, f"{tmp_path}/lake")
    loads = [['{"id":1,"t":1700,"p":{"a":1},"l":[],"n":null}', "no object", None], ['{"id":2,"t":1800}', '{"id":2.5,"t":"2026","p":{"b":"x"},"l":["y"]}'],
             ['{"id":4,"n":{"deep":true}}', '{"id":5} tail']]
    starts = []
    for i, values in enumerate(loads):
        arrive(spark, tmp_path / "landing", values, 10 * i)
        starts.append(InferredStream(spark, f"{tmp_path}/lake").run("parquet", {}, f"{tmp_path}/landing"))
    assert starts == [1, 2, 2] and sorted(stream.versions()) == [1, 2, 3]
    assert stream.read().schema.simpleString() == (
        "struct<topic:string,partition:int,offset:bigint,id:double,l:array<string>,n:struct<deep:boolean>,p:struct<a:bigint,b:string>,t:string>")
    got = {r.offset: (r.id, r.t, r.p and tuple(r.p), r.l, r.n and r.n.deep) for r in stream.read().collect()}
    assert got == {0: (1.0, "1700", (1, None), [], None), 10: (2.0, "1800", None, None, None), 11: (2.5, "2026", (None, "x"), ["y"], None),
                   20: (4.0, None, None, None, True)}
    want = T.StructType.fromDDL("t string, other int")
    assert {(r.t, r.other) for r in stream.read(want).collect()} == {("1700", None), ("1800", None), ("2026", None), (None, None)}


def test_archive_does_not_depend_on_the_order_of_loads(spark, tmp_path):
    bodies = {"a": ['{"data":[],"meta":null}', None, "cut {"], "b": ['{"data":[{"id":1},{"id":2,"m":{"k":"v"}}],"e":{}}'],
              "c": ['{"data":[{"id":"x","m":{"q":1.5}}],"meta":{"z":1},"e":{"f":2}}', "[1]"], "d": [None]}
    results = []
    for order in ("abcd", "dcba"):
        archive = ResponseArchive(spark, f"{tmp_path}/{order}")
        for load in order:
            rows = [(i, load, None, 200, body) for i, body in enumerate(bodies[load])]
            archive.add(spark.createDataFrame(rows, "request_id bigint, endpoint string, fetched_at timestamp, status int, body string"), load)
        results.append({(r.endpoint, r.request_id): r.body and json.dumps(r.body.asDict(True)) for r in archive.read().collect()})
    assert results[0] == results[1] and len(results[0]) == 7
    found = {k: v and json.loads(v) for k, v in results[0].items()}
    assert found["a", 0] == {"data": [], "e": None, "meta": None} and found["a", 1] is found["a", 2] is found["c", 1] is None
    assert found["b", 0]["data"] == [{"id": "1", "m": None}, {"id": "2", "m": {"k": "v", "q": None}}]
    assert found["c", 0]["meta"] == {"z": 1} and found["c", 0]["e"] == {"f": 2}


def test_archived_responses_equal_one_read(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/api_pages.parquet")
    want = pages.select("request_id", "status", F.to_json(F.from_json("body", BODY)).alias("body"))
    got = evolve_nested_api_archive(spark, sf0001).select("request_id", "status", F.to_json("body").alias("body"))
    assert got.count() == pages.count() and got.exceptAll(want).count() == 0
