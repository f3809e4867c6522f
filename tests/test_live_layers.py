import time
from datetime import datetime, timedelta

import pytest

from strata.sources.messages import MESSAGE_SCHEMA
from strata.streaming.medallion import StreamLayers, read_gold, run_live_medallion


def arrive(spark, folder, first, n):
    start = datetime(2026, 3, 1)
    rows = [(None, None if i % 10 == 0 else b"x", "ops-events" if i % 5 else "other", 0, i, start + timedelta(minutes=i), 0) for i in range(first, first + n)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_layers_run_beside_jobs_until_all_records_have_passed(spark, tmp_path):
    layers = StreamLayers(f"{tmp_path}/lake")
    arrive(spark, tmp_path / "landing", 0, 40)
    before = set(q.id for q in spark.streams.active)
    other = spark.readStream.format("rate").load().writeStream.format("noop").start()
    seen = []

    def work():
        seen.append(len([q for q in spark.streams.active if q.id not in before]))
        arrive(spark, tmp_path / "landing", 40, 60)
        return "trained"

    try:
        assert run_live_medallion(spark, "parquet", {}, layers, [work, lambda: 5], source_path=f"{tmp_path}/landing", state_partitions=2) == ["trained", 5]
        assert seen == [4] and other.isActive and [q.id for q in spark.streams.active if q.id not in before] == [other.id]
    finally:
        other.stop()
    sent = [i for i in range(100) if i % 5]
    assert spark.read.parquet(layers.bronze).count() == len(sent)
    kept = [i for i in sent if i % 10]
    assert spark.read.parquet(layers.silver).count() == len(kept)
    assert sum(r["count"] for r in read_gold(spark, layers).collect()) == len(kept)


def test_failures_stop_all_layers(spark, tmp_path):
    arrive(spark, tmp_path / "landing", 0, 10)
    before = len(spark.streams.active)

    def fail():
        raise OSError("made to fail")

    with pytest.raises(OSError):
        run_live_medallion(spark, "parquet", {}, StreamLayers(f"{tmp_path}/a"), [fail], source_path=f"{tmp_path}/landing", state_partitions=2)

    def break_gold():  # one layer ends while a long job runs
        layer = [q for q in spark.streams.active][-1]
        layer.stop()
        layer.awaitTermination()

    with pytest.raises(RuntimeError, match="ended early"):
        run_live_medallion(spark, "parquet", {}, StreamLayers(f"{tmp_path}/b"), [break_gold, lambda: time.sleep(5)],
                           source_path=f"{tmp_path}/landing", state_partitions=2)
    assert len(spark.streams.active) == before
