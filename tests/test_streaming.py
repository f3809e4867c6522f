"""Streaming medallion on made-up topic records: restart safety and equality with a batch recount."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from strata.sources.messages import MESSAGE_SCHEMA
from strata.streaming import medallion as smed

T0 = dt.datetime(2026, 3, 1)


def stage(spark, folder, rows, order):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(folder)
    for n in os.listdir(folder):
        os.utime(os.path.join(folder, n), (time.time() - 1000 + order, time.time() - 1000 + order))


def records(start, n, topic="ops-events"):
    # Made-up records: every seventh value is a tombstone, one value has invalid UTF-8.
    out = []
    for i in range(start, start + n):
        value = None if i % 7 == 0 else (b"\xff\xfe" if i == 3 else b'{"event_id":%d}' % i)
        out.append((b"k", value, topic, 0, i, T0 + dt.timedelta(minutes=2 * i), 0))
    return out


def test_two_runs_equal_batch_recount(spark, tmp_path):
    landing = tmp_path / "landing"
    layers = smed.StreamLayers(str(tmp_path / "lake"))
    first = records(0, 40) + records(100, 5, topic="ops-audit")
    stage(spark, str(landing / "seg-000"), first, 0)
    smed.run_stream_medallion(spark, "parquet", {}, layers, source_path=str(landing / "*"), state_partitions=4)
    second = records(40, 40)
    stage(spark, str(landing / "seg-001"), second, 1)
    smed.run_stream_medallion(spark, "parquet", {}, layers, source_path=str(landing / "*"), state_partitions=4)
    smed.run_stream_medallion(spark, "parquet", {}, layers, source_path=str(landing / "*"), state_partitions=4)

    gold = {r["window_start"]: r["count"] for r in smed.read_gold(spark, layers).collect()}
    want = {}
    for _, value, topic, _, _, ts, _ in first + second:
        if topic == "ops-events" and value is not None:
            start = ts.replace(minute=ts.minute - ts.minute % 5, second=0)
            want[start] = want.get(start, 0) + 1
    assert gold == want
    bronze = spark.read.parquet(layers.bronze)
    assert bronze.count() == 80
    assert bronze.where(F.col("value").isNull()).count() == len([r for r in first + second if r[2] == "ops-events" and r[1] is None])
    assert bronze.where(~F.is_valid_utf8("value")).count() == 1


def test_wall_clock_gold_keeps_totals(spark, tmp_path):
    landing = tmp_path / "landing"
    layers = smed.StreamLayers(str(tmp_path / "lake"))
    stage(spark, str(landing / "seg-000"), records(0, 30), 0)
    smed.run_stream_medallion(spark, "parquet", {}, layers, source_path=str(landing / "*"), clock=None, state_partitions=2)
    gold = smed.read_gold(spark, layers)
    assert gold.agg(F.sum("count")).first()[0] == len([r for r in records(0, 30) if r[1] is not None])


def test_layers_run_at_the_same_time(spark, tmp_path):
    landing = tmp_path / "landing"
    layers = smed.StreamLayers(str(tmp_path / "lake"))
    stage(spark, str(landing / "seg-000"), records(0, 30), 0)
    smed.run_stream_medallion(spark, "parquet", {}, layers, source_path=str(landing / "*"), mode="every 1 second", state_partitions=2, timeout=40)
    gold = smed.read_gold(spark, layers)
    assert gold.agg(F.sum("count")).first()[0] == len([r for r in records(0, 30) if r[1] is not None])


def test_far_apart_events_do_not_span_a_series(spark):
    from datetime import datetime, timedelta

    from strata.plans.topic import rate_anomalies

    times = [datetime(1, 2, 1)] + [datetime(2026, 3, 1) + timedelta(minutes=5 * i) for i in range(14) for _ in range(200 if i == 13 else 2 + i % 2)]
    got = rate_anomalies(spark.createDataFrame([(t,) for t in times], "event_time timestamp")).collect()
    assert [r["count"] for r in got if r.window_start > datetime(2026, 3, 1, 1)] == [200]
