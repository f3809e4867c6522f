"""Arriving order lines joined with arriving account changes.

An order line gets the account version that was valid at the start of its order date.  Files of
order lines arrive by landing date and account changes by the time of the change; either may run
ahead.  A line therefore waits until the changes up to its order date have arrived, and is then
written once.

Both inputs are taken by file streams, whose checkpoints remember what has arrived.  Lines are stored
by arrival and by the date they wait for.  The name of every finished piece of the result says up to
which arrival and date it goes, so the next piece reads only folders that hold lines not yet written,
and a run that stopped midway is simply repeated.  Runs over one folder follow one another.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import ChangeTable
from strata.operators.snapshots import SnapshotTable
from strata.plans.accounts import CHANGE_COLUMNS, CHANGE_SCHEMA, history_scd2
from strata.plans.orders import LANDING_DATE, typed_order_rows
from strata.plans.sales_lakehouse import FILE_LINES
from strata.sources.landed import partition_date
from strata.streaming.runner import drain

LINE = "source_file string, line_no int, order_id string, product_id string, customer_id string, order_date date"
LINE_COLUMNS = [c.split()[0] for c in LINE.split(", ")]
JOINED = f"{LINE}, change_id bigint, segment string, country string"
# An order date may lie this many days before its file landed; lines outside of that get no account.
MAX_AGE = 7
# The date on which lines that need no account wait: none of their changes is outstanding.
NOT_WAITING = date(1970, 1, 1)


class OrderAccountJoin:
    """The joined lines under ``path``, with all that the streams have to remember."""

    def __init__(self, spark: SparkSession, path: str, most_batches: int = 8):
        self.spark, self.path, self.most_batches = spark, path.rstrip("/"), most_batches
        self.accounts = ChangeTable(spark, f"{self.path}/accounts", CHANGE_SCHEMA, ["account_id"], ["updated_at", "change_id"])
        self.joined = SnapshotTable(spark, f"{self.path}/joined")
        self.fs = self.joined.fs

    def run(self, order_files: str, account_changes: str, complete_until: date | None = None) -> None:
        """Take what has arrived in two folders (an order file comes whole) and write the lines that need not wait.

        Changes are known to be complete up to the latest one that arrived.  ``complete_until`` says so for a
        later date, when the accounts have not changed since or no more changes will come.
        """
        self._take("accounts", account_changes, CHANGE_SCHEMA, lambda new, _: self.accounts.merge(new.select(*CHANGE_COLUMNS)) and None)
        self._take("lines", order_files, FILE_LINES, self._store_lines)
        self._write_ready(complete_until or NOT_WAITING)

    def _take(self, name: str, folder: str, schema: str, store) -> None:
        arriving = self.spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
        drain(arriving.writeStream.foreachBatch(store).option("checkpointLocation", f"{self.path}/_taken/{name}").trigger(availableNow=True).start())

    def _store_lines(self, files: DataFrame, batch_id: int) -> None:
        """Keep the type-valid lines; a batch repeated after a failure replaces what it stored before."""
        landed = partition_date(F.col("source_file"), LANDING_DATE)
        joins = F.col("order_date").between(F.date_sub(landed, MAX_AGE), landed) & F.col("customer_id").isNotNull()
        lines = typed_order_rows(files).where(F.size("rejected_columns") == 0).select(
            *LINE_COLUMNS, landed.alias("landed"), F.when(joins, F.col("order_date")).otherwise(F.lit(NOT_WAITING)).alias("day"))
        lines.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{self.path}/lines/batch={batch_id + 1:09d}")

    def _marks(self) -> tuple[int, date, date]:
        """Arrival and date up to which lines are written, and the latest landing date among them."""
        last = self.joined.latest_at_or_before(None)
        if last is None:
            return 0, NOT_WAITING - timedelta(days=1), NOT_WAITING
        batch, day, landed = last.split("_")
        return int(batch), date.fromisoformat(day), date.fromisoformat(landed)

    def _write_ready(self, complete_until: date) -> None:
        batches = self.fs.list_dirs(f"{self.path}/lines")
        if not batches:
            return
        batch, day, landed = self._marks()
        arrived = int(batches[-1].partition("=")[2])
        # Another change may still come for the very moment of the latest one.
        known = self.accounts.rows().agg(F.to_date(F.max("updated_at") - F.expr("INTERVAL 1 MICROSECOND"))).first()[0]
        until = max(day, complete_until, known or NOT_WAITING)
        if (arrived, until) == (batch, day):
            return
        lines = self.spark.read.schema(f"{LINE}, landed date, batch int, day date").parquet(f"{self.path}/lines")
        landed = max(landed, lines.where(F.col("batch") > batch).agg(F.max("landed")).first()[0] or landed)
        ready = lines.where((F.col("day") <= F.lit(until)) & ((F.col("batch") > batch) | (F.col("day") > F.lit(day))))
        self.joined.write(self._with_accounts(ready), f"{arrived:09d}_{until}_{landed}")
        self._forget_accounts(min(until, landed - timedelta(days=MAX_AGE)))

    def _with_accounts(self, lines: DataFrame) -> DataFrame:
        versions = history_scd2(self.accounts.rows().dropDuplicates(["change_id"])).select("account_id", "change_id", "segment", "country", "valid_from", "valid_to")
        start = F.col("day").cast("timestamp")
        valid = (F.col("customer_id") == F.col("account_id")) & (F.col("valid_from") <= start) & (F.col("valid_to").isNull() | (F.col("valid_to") > start))
        return lines.join(versions, valid, "left").select(*LINE_COLUMNS, "change_id", "segment", "country")

    def _forget_accounts(self, day: date) -> None:
        """From time to time, drop the changes that a later one had replaced by ``day``: no line to come is older."""
        batches = self.accounts.batches
        live = batches.live_batches()
        if len(live) <= self.most_batches:
            return
        rows, old = self.accounts.rows(), F.col("updated_at") <= F.lit(day).cast("timestamp")
        batches.append(rows.where(~old).unionByName(self.accounts.latest(rows.where(old))), supersedes=live)
        batches.remove_superseded()

    def read(self) -> DataFrame:
        """All lines written so far."""
        finished = self.joined.finished_ids()
        if not finished:
            return self.spark.createDataFrame([], JOINED)
        return self.spark.read.schema(JOINED).parquet(*map(self.joined.folder, finished))


# Every type-valid order line (``typed_lines``) with the account version valid at the start of its order date.
LINES_WITH_ACCOUNTS_SQL = """
WITH versions AS (SELECT *, lead(updated_at) OVER (PARTITION BY account_id ORDER BY updated_at, change_id) AS valid_to FROM account_cdc),
lines AS (SELECT *, CAST(regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS landed FROM typed_lines)
SELECT source_file, line_no, order_id, product_id, customer_id, order_date, change_id, segment, country
FROM lines LEFT JOIN versions ON account_id = customer_id AND op <> 'd' AND order_date BETWEEN landed - 7 AND landed
     AND updated_at <= CAST(order_date AS TIMESTAMP) AND (valid_to IS NULL OR valid_to > CAST(order_date AS TIMESTAMP))
"""
