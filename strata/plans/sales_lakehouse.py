"""Silver and gold sales tables that are brought up to date run after run.

Account changes, order files and payment responses arrive as files in three folders.  Each run

1. reads the files that no earlier run has taken (a file stream remembers them in its checkpoint,
   after their rows are stored) and appends their rows to the silver tables, which keep every
   version and are read by latest row per key;
2. finds the days that the new rows touch: those of changed order lines and payments, before and
   after the change, and all days of accounts that changed;
3. computes gold again for these days only and adds them as a finished snapshot.

The name of a gold snapshot says up to which silver batches it goes.  So a run that stopped midway
is simply repeated: rows that it stored twice have one latest version, and gold starts again from
the last finished snapshot.  Runs of one lakehouse follow one another; they don't overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import ChangeTable
from strata.operators.snapshots import PREFIX, SnapshotTable
from strata.plans.accounts import CHANGE_COLUMNS, CHANGE_SCHEMA, CURRENT_COLUMNS, clean_accounts
from strata.plans.orders import CURRENT_LINE_COLUMNS, ORDER_LINE_SCHEMA, line_revenue, order_line_versions
from strata.plans.payments import PAYMENTS_ENDPOINT, RECORD_COLUMNS, REFUNDS_ENDPOINT, page_records
from strata.streaming.runner import drain

FILE_LINES = "file_path string, line_no int, line string"
RESPONSES = "request_id bigint, endpoint string, query string, page int, fetched_at timestamp, status int, body string"
PAYMENTS = ("endpoint string, id string, account_id string, amount decimal(12,2), currency string, status string, "
            "created_at timestamp, query string, page int, fetched_at timestamp, request_id bigint")
GOLD = "day date, country string, orders bigint, revenue double, paid decimal(22,2), empty boolean"


class SalesLakehouse:
    """The tables under ``path``; another process that opens the same path goes on where the last one stopped."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.accounts = ChangeTable(spark, f"{path}/silver/accounts", CHANGE_SCHEMA, ["account_id"], ["updated_at", "change_id"])
        self.lines = ChangeTable(spark, f"{path}/silver/order_lines", ORDER_LINE_SCHEMA, ["order_id", "product_id"], ["source_file", "line_no"])
        self.payments = ChangeTable(spark, f"{path}/silver/payments", PAYMENTS, ["endpoint", "id"], ["fetched_at", "request_id"])
        self.gold = SnapshotTable(spark, f"{path}/gold/sales")

    def run(self, account_changes: str, order_files: str, responses: str) -> None:
        """Take what is new in the three landing folders (an order file comes whole) and bring gold up to date."""
        self._take("accounts", account_changes, CHANGE_SCHEMA, lambda new: self.accounts.merge(new.select(*CHANGE_COLUMNS)))
        self._take("order_lines", order_files, FILE_LINES, lambda new: self.lines.merge(order_line_versions(new)))
        self._take("payments", responses, RESPONSES, lambda new: self.payments.merge(page_records(new)))
        self.refresh_gold()

    def _take(self, name: str, folder: str, schema: str, store) -> None:
        arriving = self.spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
        drain(arriving.writeStream.foreachBatch(lambda new, _: store(new) and None)
              .option("checkpointLocation", f"{self.path}/_taken/{name}").trigger(availableNow=True).start())

    def current_accounts(self) -> DataFrame:
        """Live accounts with cleaned attributes."""
        return clean_accounts(self.accounts.latest().where("op <> 'd'").select(*CURRENT_COLUMNS))

    def current_lines(self) -> DataFrame:
        return self.lines.latest().select(*CURRENT_LINE_COLUMNS)

    def current_payments(self) -> DataFrame:
        return self.payments.latest().select(*RECORD_COLUMNS)

    def refresh_gold(self) -> None:
        """Compute gold again for the days that silver batches since the last finished snapshot touch."""
        done = self.gold.latest_at_or_before(None)
        marks = [int(x) for x in done.split("-")] if done else [0, 0, 0]
        tables = [self.accounts, self.lines, self.payments]
        upto = [t.last_batch() for t in tables]
        if upto == marks:
            return
        accounts, lines, payments = [t.rows(after=m) if u > m else t.rows().limit(0) for t, m, u in zip(tables, marks, upto)]
        changed = accounts.select("account_id").distinct()
        all_lines = self.lines.rows().withColumn("day", F.col("order_date"))
        all_payments = self.payments.rows().withColumn("day", F.to_date("created_at"))
        days = None
        for rows, new, keys, owner in ((all_lines, lines, self.lines.keys, "customer_id"), (all_payments, payments, self.payments.keys, "account_id")):
            for touched in (rows.join(new.select(*keys).distinct(), keys, "left_semi"),
                            rows.join(changed, rows[owner] == changed["account_id"], "left_semi")):
                days = touched.select("day") if days is None else days.union(touched.select("day"))
        days = days.where("day is not null").distinct().persist()
        rows = self._sales(all_lines, all_payments, days)
        # A day that has lost all its rows is kept as empty, so that its former rows no longer count.
        marked = days.select("day", F.lit(True).alias("empty"))
        self.gold.write(rows.withColumn("empty", F.lit(False)).unionByName(marked, allowMissingColumns=True), "-".join(f"{u:09d}" for u in upto))
        days.unpersist()

    def _sales(self, lines: DataFrame, payments: DataFrame, days: DataFrame) -> DataFrame:
        """Gold rows of ``days``, from the keys that have had a version on one of them."""
        def current(table: ChangeTable, rows: DataFrame, day) -> DataFrame:
            keys = rows.join(days, "day", "left_semi").select(*table.keys).distinct()
            return table.latest(rows.join(keys, table.keys, "left_semi")).withColumn("day", day).join(days, "day", "left_semi")

        ordered = current(self.lines, lines, F.col("order_date")).select(
            "day", F.col("customer_id").alias("account_id"), "order_id", line_revenue(True).alias("revenue"))
        settled = current(self.payments, payments, F.to_date("created_at")).where(
            (F.col("status") == "settled") & (F.col("currency") == "EUR") & F.col("endpoint").isin(PAYMENTS_ENDPOINT, REFUNDS_ENDPOINT))
        paid = settled.select("day", "account_id", F.when(F.col("endpoint") == REFUNDS_ENDPOINT, -F.col("amount")).otherwise(F.col("amount")).alias("paid"))
        sales = ordered.unionByName(paid, allowMissingColumns=True)
        countries = self.current_accounts().select("account_id", "country")
        return sales.join(countries, "account_id", "left").groupBy("day", "country").agg(
            F.count_distinct("order_id").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(22,2)").alias("paid"))

    def sales(self) -> DataFrame:
        """Gold: orders, revenue and net settled payments per day and country."""
        finished = self.gold.finished_ids()
        if not finished:
            return self.spark.createDataFrame([], GOLD).drop("empty")
        name = PREFIX[:-1]
        rows = self.spark.read.schema(f"{GOLD}, {name} string").option("basePath", self.gold.path).parquet(*map(self.gold.folder, finished))
        latest = rows.groupBy("day").agg(F.max(name).alias(name))
        return rows.join(latest, ["day", name]).where("not empty").select("day", "country", "orders", "revenue", "paid")


# Orders, revenue and net settled payments per day and country, from all input at once.
SALES_SQL = r"""
WITH acc AS (SELECT account_id, CASE WHEN regexp_full_match(upper(trim(country)), '[A-Z]{2}') THEN upper(trim(country)) END AS country
             FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, change_id DESC) AS rn FROM account_cdc)
             WHERE rn = 1 AND op <> 'd'),
rec AS (SELECT endpoint, fetched_at, request_id, unnest(from_json(body, '{"data": [{"id": "VARCHAR", "account_id": "VARCHAR",
        "amount": "VARCHAR", "currency": "VARCHAR", "status": "VARCHAR", "created_at": "VARCHAR"}]}').data) AS r
        FROM api_pages WHERE status = 200 AND body IS NOT NULL),
pay AS (SELECT endpoint, r.id AS id, arg_max(r, (fetched_at, request_id)) AS r FROM rec GROUP BY 1, 2),
moves AS (
  SELECT order_date AS day, customer_id AS account_id, order_id, coalesce(quantity * unit_price, 0) AS revenue, 0 AS paid
  FROM order_lines WHERE order_date IS NOT NULL
  UNION ALL
  SELECT CAST(CAST(r.created_at AS TIMESTAMPTZ) AS DATE), r.account_id, NULL, 0,
         CASE endpoint WHEN '/v2/refunds' THEN -1 ELSE 1 END * CAST(r.amount AS DECIMAL(12, 2))
  FROM pay WHERE r.status = 'settled' AND r.currency = 'EUR' AND endpoint IN ('/v2/payments', '/v2/refunds'))
SELECT day, country, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue, sum(paid) AS paid
FROM moves LEFT JOIN acc USING (account_id) GROUP BY 1, 2
"""
