"""What jobs leave in their tables: raw rejected lines, snapshots of quiet days, replaced dates, metrics of every batch."""

from pyspark.sql import functions as F
from strata.plans import medallion, orders
from strata.streaming import medallion as streamed
from strata.tables import Table, overwrite_partitions, scan_table

MESSAGES = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def landed(spark, rows):
    """Made-up landed lines: (date, line)."""
    return spark.createDataFrame([(f"landing/events/dt={d}/part-0.json", i, line) for i, (d, line) in enumerate(rows, 1)],
                                 "file_path string, line_no int, line string")


def test_rejected_orders_keep_their_line(spark, tmp_path):
    lines = ["order_id,customer_id,product_id,quantity,order_date", "1,c,p,2,2026-03-01", '2,"c,d",p,x,2026-03-01']
    spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(lines, 1)], "file_path string, line_no int, line string") \
        .write.parquet(str(tmp_path / "order_feed.parquet"))
    orders.enforce_order_schema(spark, str(tmp_path), str(tmp_path / "out"))
    rejected = spark.read.parquet(str(tmp_path / "out" / "orders_rejected")).collect()
    assert [(r.line_no, r.line, r.rejected_columns) for r in rejected] == [(3, lines[2], ["quantity"])]


def test_rebuilt_dates_lose_what_is_gone(spark, tmp_path):
    gold = lambda rows: spark.createDataFrame(rows, "category string, count bigint, dt string").withColumn("dt", F.to_date("dt"))
    table = Table(str(tmp_path / "daily"))
    overwrite_partitions(gold([("a", 1, "2026-03-01"), ("a", 2, "2026-03-02"), ("a", 3, "2026-03-03")]), table, ["dt"])
    medallion.replace_dates(spark, gold([("b", 5, "2026-03-03")]), table, "2026-03-02", "2026-03-03")
    assert sorted((str(r["dt"]), r["category"], r["count"]) for r in scan_table(spark, table).collect()) == [
        ("2026-03-01", "a", 1), ("2026-03-03", "b", 5)]


def test_metrics_cover_batches_that_a_query_forgets(spark, tmp_path):
    for i in range(4):
        value = bytearray(b"{}") if i else None
        spark.createDataFrame([(None, value, "ops-events", 0, i, None, 0)], MESSAGES).coalesce(1).write.parquet(str(tmp_path / "in" / str(i)))
    key = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        found = streamed.run_stream_medallion(spark, "parquet", {"maxFilesPerTrigger": "1"}, streamed.StreamLayers(str(tmp_path / "lake")),
                                              source_path=str(tmp_path / "in" / "*"), state_partitions=2, observe=True)
    finally:
        spark.conf.set(key, before)
    assert sorted(b for layer, b, _, _ in found if layer == "bronze") == [0, 1, 2, 3]
    assert sum(nulls for layer, _, _, nulls in found if layer == "bronze") == 1
