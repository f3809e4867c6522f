"""Current order lines and their daily revenue, from which a faulty delivery can be taken back.

The silver table keeps every version of an order line, so the lines that a delivery had replaced are
still there.  A withdrawal writes the batches that hold lines of the withdrawn files again, without
them, and the earlier versions count once more.  Its report is committed together with the new
batch.  Gold notes up to which silver batch it goes and is then corrected for the order dates that
later batches touch: whatever a run that stopped midway has left undone, the next one finds and
finishes.  Runs over one folder follow one another; they don't overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import ChangeTable
from strata.plans.orders import CURRENT_LINE_COLUMNS, LANDING_DATE, ORDER_LINE_SCHEMA, daily_revenue, order_feed, order_line_versions
from strata.session import new_run_folder, use_utc
from strata.sources.landed import partition_date
from strata.tables import Table, overwrite_partitions

KEYS = ["order_id", "product_id"]
REPORT_COLUMNS = [*KEYS, "withdrawn_file", "old_quantity", "restored_file", "new_quantity"]
# A withdrawal's report, with the order dates on which the line stood before and stands afterwards.
REPORT = ("landing_date date, order_id string, product_id string, withdrawn_file string, old_quantity int, old_date date, "
          "restored_file string, new_quantity int, new_date date")
DAILY_REVENUE = "orders bigint, lines bigint, quantity bigint, revenue double, order_date date"


class OrderTables:
    """Silver order lines and gold daily revenue under ``path``; they outlive the run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.lines = ChangeTable(spark, f"{self.path}/silver/order_lines", ORDER_LINE_SCHEMA, KEYS, ["source_file", "line_no"])
        self.gold = Table(f"{self.path}/gold/daily_revenue")
        self.fs = self.lines.batches.fs
        self.mark = f"{self.path}/gold/_silver_batch"

    def deliver(self, files: DataFrame) -> None:
        """Merge landed order files, given as (file_path, line_no, line), and bring gold up to date."""
        self.refresh_gold()
        nothing_withdrawn = self.spark.createDataFrame([], REPORT)
        self.lines.batches.append(order_line_versions(files).select(*self.lines.schema.names), notes=nothing_withdrawn)
        self.refresh_gold()

    def withdraw(self, landing_date: str) -> DataFrame:
        """Take back all files landed on a date; one row per current line that went, with the line now in its place.

        Repeated after a failure, it finishes the withdrawal and returns its whole report.
        """
        before = self.gold_batch()
        self.refresh_gold()
        day = F.lit(landing_date).cast("date")
        withdrawn = F.coalesce(partition_date(F.col("source_file"), LANDING_DATE) == day, F.lit(False))
        stored = self._stored().withColumn("_gone", withdrawn)
        touched = [r[0] for r in stored.where("_gone").select("batch").distinct().collect()]
        if touched:
            kept = stored.where(F.col("batch").isin(touched) & ~F.col("_gone")).select(*self.lines.schema.names)
            self.lines.batches.append(kept, supersedes=touched, notes=self._report(stored, day))
            self.refresh_gold()
        return self._reports(after=before).where(F.col("landing_date") == day).select(*REPORT_COLUMNS)

    def _stored(self) -> DataFrame:
        """All versions of all lines, with the silver batch that holds them."""
        batches = self.lines.batches
        live = batches.live_batches()
        if not live:
            return self.lines.rows().withColumn("batch", F.lit(0))
        return self.spark.read.schema(self.lines.schema).format(batches.format).option("basePath", f"{batches.path}/data") \
            .load([batches.folder(b) for b in live]).withColumn("batch", F.col("batch").cast("int"))

    def _report(self, stored: DataFrame, day) -> DataFrame:
        """The lines whose current version goes, beside the latest version that stays."""
        keys = stored.where("_gone").select(*KEYS).distinct()
        version, place = F.struct("source_file", "quantity", "order_date", "_gone"), F.struct("source_file", "line_no")
        found = stored.join(keys, KEYS, "left_semi").groupBy(*KEYS).agg(
            F.max_by(version, place).alias("old"), F.max_by(version, F.when(~F.col("_gone"), place)).alias("new"))
        return found.where("old._gone").select(
            day.alias("landing_date"), *KEYS, F.col("old.source_file").alias("withdrawn_file"), F.col("old.quantity").alias("old_quantity"),
            F.col("old.order_date").alias("old_date"), F.col("new.source_file").alias("restored_file"),
            F.col("new.quantity").alias("new_quantity"), F.col("new.order_date").alias("new_date"))

    def _reports(self, after: int) -> DataFrame:
        found = self.lines.batches.read_notes(REPORT, after)
        return self.spark.createDataFrame([], REPORT) if found is None else found

    def gold_batch(self) -> int:
        """The silver batch up to which gold goes."""
        return int(self.fs.read_text(self.mark) or 0)

    def refresh_gold(self) -> None:
        """Compute gold again for the order dates that silver batches since the last refresh touch."""
        done, last = self.gold_batch(), self.lines.last_batch()
        if last == done:
            return
        rows = self.lines.rows()
        merged = self.lines.rows(after=done).select(*KEYS).distinct()
        reports = self._reports(after=done)
        dates = rows.join(merged, KEYS, "left_semi").select("order_date") \
            .union(reports.select("old_date")).union(reports.select("new_date")).where("order_date is not null").distinct().persist()
        # Only keys with a version on one of the dates can have their current line there.
        keys = rows.join(dates, "order_date", "left_semi").select(*KEYS).distinct()
        current = self.lines.latest(rows.join(keys, KEYS, "left_semi"))
        # A date that has lost all its lines gets a row without lines, which readers skip.
        gold = dates.join(daily_revenue(current), "order_date", "left").fillna(0)
        overwrite_partitions(gold, self.gold, ["order_date"])
        dates.unpersist()
        self.fs.write_text(self.mark, str(last))

    def current_lines(self) -> DataFrame:
        return self.lines.latest().select(*CURRENT_LINE_COLUMNS)

    def revenue(self) -> DataFrame:
        """Gold: orders, lines, quantity and revenue per order date."""
        if not self.gold_batch():
            return self.spark.createDataFrame([], DAILY_REVENUE).select("order_date", "orders", "lines", "quantity", "revenue")
        return self.spark.read.schema(DAILY_REVENUE).format(self.gold.format).load(self.gold.path).where("lines > 0") \
            .select("order_date", "orders", "lines", "quantity", "revenue")


def withdraw_order_delivery(spark: SparkSession, folder: str, landing_date: str = "2026-03-10", target: str | None = None) -> DataFrame:
    """Store the order lines of all landed files, then take back those that landed on one date."""
    use_utc(spark)
    tables = OrderTables(spark, target or new_run_folder(spark, "order_tables"))
    tables.deliver(order_feed(spark, folder))
    return tables.withdraw(landing_date)


# Current lines (``order_lines``) that came from files landed on 2026-03-10, with the current lines of
# all other files (``other_lines``) in their place.
WITHDRAWAL_SQL = """
SELECT o.order_id, o.product_id, o.source_file AS withdrawn_file, o.quantity AS old_quantity,
       n.source_file AS restored_file, n.quantity AS new_quantity
FROM order_lines o LEFT JOIN other_lines n USING (order_id, product_id)
WHERE contains(o.source_file, '/2026-03-10/')
"""
