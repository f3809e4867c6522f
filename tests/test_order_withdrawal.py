import duckdb
import pytest
from pyspark.sql import functions as F

from strata.operators.batches import BatchTable
from strata.plans import order_withdrawal
from strata.plans.order_withdrawal import WITHDRAWAL_SQL, OrderTables
from strata.plans.orders import current_order_lines, daily_revenue
from tests.conftest import rows_equal

HEADER = "order_id,customer_id,product_id,quantity,order_date,unit_price,note"


def landed(spark, files):
    """Landed files as rows, from {path: data lines}; made up for the test."""
    rows = [(path, n, line) for path, lines in files.items() for n, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def same_tables(tables, files):
    """Stored lines and gold equal those computed at once from ``files``."""
    want = current_order_lines(files)
    rows_equal(tables.current_lines(), want.collect())
    rows_equal(tables.revenue(), daily_revenue(want).collect())


def test_whole_feed(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/order_feed.parquet")
    others = feed.where(~F.contains("file_path", F.lit("/2026-03-10/")))
    con = duckdb.connect()
    con.register("order_lines", current_order_lines(feed).toPandas())
    con.register("other_lines", current_order_lines(others).toPandas())
    want = con.execute(WITHDRAWAL_SQL).fetchall()
    assert any(r[4] for r in want) and any(r[4] is None for r in want)
    rows_equal(order_withdrawal.withdraw_order_delivery(spark, sf001, target=str(tmp_path)), want)
    tables = OrderTables(spark, str(tmp_path))
    same_tables(tables, others)
    assert tables.withdraw("2026-03-10").count() == 0
    tables.deliver(feed.where(F.contains("file_path", F.lit("/2026-03-10/"))))
    same_tables(tables, feed)
    rows_equal(tables.withdraw("2026-03-10"), want)


FIRST = {"/in/2026-03-01/a.csv": ["1,A,p,2,2026-03-01,1.5,", "2,B,p,1,2026-03-01,4,"]}
FAULTY = {"/in/2026-03-02/b.csv": ["1,A,p,9,2026-03-05,1.5,", "3,A,p,1,2026-03-06,2,", "2,B,p,7,2026-03-01,4,"]}
LATER = {"/in/2026-03-03/c.csv": ["2,B,p,3,2026-03-01,4,"]}
REPORT = {("1", "p", "/in/2026-03-02/b.csv", 9, "/in/2026-03-01/a.csv", 2), ("3", "p", "/in/2026-03-02/b.csv", 1, None, None)}


def delivered(spark, path):
    tables = OrderTables(spark, str(path))
    for files in (FIRST, FAULTY, LATER):
        tables.deliver(landed(spark, files))
    return tables


def test_only_what_the_delivery_touched_is_written(spark, tmp_path, monkeypatch):
    tables = delivered(spark, tmp_path)
    written = []
    write = order_withdrawal.overwrite_partitions
    monkeypatch.setattr(order_withdrawal, "overwrite_partitions", lambda gold, *rest: (
        written.extend(str(r[0]) for r in gold.select("order_date").collect()), write(gold, *rest)))
    assert set(map(tuple, tables.withdraw("2026-03-02").collect())) == REPORT
    assert tables.lines.batches.live_batches() == [1, 3, 4] and sorted(written) == ["2026-03-01", "2026-03-05", "2026-03-06"]
    same_tables(tables, landed(spark, FIRST | LATER))


@pytest.mark.parametrize("owner, step", [(BatchTable, "append"), (OrderTables, "refresh_gold")])
def test_a_failed_withdrawal_is_repeated(spark, tmp_path, monkeypatch, owner, step):
    delivered(spark, tmp_path)
    done = getattr(owner, step)

    def fail(self, *args, **more):
        if step == "refresh_gold" and self.lines.last_batch() == self.gold_batch():
            return done(self)
        raise OSError("made to fail")

    with monkeypatch.context() as broken:  # before silver is corrected, or between silver and gold
        broken.setattr(owner, step, fail)
        with pytest.raises(OSError):
            OrderTables(spark, str(tmp_path)).withdraw("2026-03-02")
    tables = OrderTables(spark, str(tmp_path))
    assert set(map(tuple, tables.withdraw("2026-03-02").collect())) == REPORT
    same_tables(tables, landed(spark, FIRST | LATER))


def test_nothing_stored(spark, tmp_path):
    tables = OrderTables(spark, str(tmp_path))
    assert tables.withdraw("2026-03-02").count() == tables.revenue().count() == tables.current_lines().count() == 0
