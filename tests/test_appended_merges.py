from datetime import datetime, timedelta

from pyspark.sql import functions as F

from strata.plans import accounts, attribution, orders
from tests.conftest import rows_equal


def test_order_lines_after_every_landing_date(spark, sf0001):
    got = orders.order_lines_daily_merge(spark, sf0001).persist()
    feed = spark.read.parquet(f"{sf0001}/order_feed.parquet")
    days = sorted(r[0] for r in feed.select(F.regexp_extract("file_path", orders.LANDING_DATE, 1)).distinct().collect())
    assert sorted(str(r[0]) for r in got.select("landing_date").distinct().collect()) == days
    for day in (days[0], days[len(days) // 2], days[-1]):
        until = feed.where(F.regexp_extract("file_path", orders.LANDING_DATE, 1) <= day)
        shown = got.where(F.col("landing_date") == day).drop("landing_date")
        want = orders.current_order_lines(until)
        assert shown.count() == want.count() and shown.exceptAll(want).count() == 0


def test_extract_goes_on_from_its_mark(spark, tmp_path):
    schema = "change_id bigint, account_id string, op string, name string, email string, country string, segment string, credit_limit double, updated_at timestamp"
    for last in (2, 3):
        rows = [(i, "A", "u", None, None, None, None, None, None) for i in range(1, last + 1)]
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/account_cdc.parquet")
        new = accounts.incremental_account_extract(spark, str(tmp_path), target=f"{tmp_path}/lake")
        assert [(r.change_id, r.new_mark) for r in new.orderBy("change_id").collect()] == ([(1, 2), (2, 2)] if last == 2 else [(3, 3)])
    assert accounts.incremental_account_extract(spark, str(tmp_path), target=f"{tmp_path}/lake").count() == 0


def test_purchases_match_duckdb(spark, sf001, duck):
    rows_equal(attribution.attribute_purchases_to_clicks(spark, sf001), duck.execute(attribution.ATTRIBUTION_SQL).fetchall())


def test_latest_click_within_reach(spark):
    start = datetime(2026, 3, 1, 10, 29)
    at = lambda minutes, micros=0: start + timedelta(minutes=minutes, microseconds=micros)
    rows = [(1, 7, "click", at(0), None), (2, 7, "purchase", at(30), 1.0), (3, 7, "purchase", at(30, 1), 2.0), (4, 7, "click", at(31), None),
            (9, 7, "click", at(31), None), (5, 7, "purchase", at(31), None), (6, 8, "purchase", at(31), 3.0), (10, 8, "click", at(32), None), (11, 7, "view", at(32), None)]
    got = attribution.attribute(spark.createDataFrame(rows, "event_id bigint, user_id bigint, event_type string, event_time timestamp, amount double"))
    assert {r.event_id: (r.click_id, r.click_time) for r in got.collect()} == {2: (1, at(0)), 3: (None, None), 5: (9, at(31)), 6: (None, None)}
