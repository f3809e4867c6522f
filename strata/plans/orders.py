"""Landed CSV order files: scanning, landing, typing with rejects, the current order lines, and gold.

The order feed is held as rows of (file_path, line_no, line), line 1 of each
file being its header.  ``current_order_lines`` is the silver table most gold
jobs start from: one row per (order_id, product_id), later files replacing
earlier versions of a line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.merge import ChangeTable, latest_per_key
from strata.operators.topk import top_k_per_group
from strata.operators.schema import create_typed_table, enforce_schema
from strata.functions.timefmt import ISO_DATE_PATTERN, week_start
from strata.session import new_run_folder, use_utc
from strata.sources.csvlines import files_missing_columns, parse_csv_lines
from strata.sources.inputs import read_input
from strata.sources.landed import partition_date
from strata.tables import Table, overwrite_partitions, scan_table, write_append, write_overwrite

# Header columns of an order file; 'channel' exists only in newer files.
ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "order_date", "unit_price", "note", "channel"]

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
])

# A decimal number written plainly, optionally signed, with optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "order_feed")


def parse_orders(lines: DataFrame, *keep: str) -> DataFrame:
    """Data lines with ``source_file``, ``line_no``, ``keep`` and the eight header columns as text."""
    rows = parse_csv_lines(lines, ORDER_COLUMNS, keep=["file_path", "line_no", *keep])
    return rows.withColumnRenamed("file_path", "source_file")


def scan_order_csv(spark: SparkSession, folder: str) -> DataFrame:
    return parse_orders(order_feed(spark, folder)).select("source_file", *ORDER_COLUMNS)


def land_order_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """CSV order files -> rows with an order_id -> a Parquet folder (replaced on rerun)."""
    table = Table(target or new_run_folder(spark, "land_order_csv") + "/orders_landed")
    rows = parse_orders(order_feed(spark, folder)).where(F.col("order_id").isNotNull()).select(*ORDER_COLUMNS)
    write_overwrite(rows, table)
    return scan_table(spark, table)


def type_orders(rows: DataFrame) -> DataFrame:
    """Typed order rows with ``rejected_columns``: quantity must be a 32-bit integer after trimming
    spaces, order_date a real YYYY-MM-DD date; null stays null and is valid."""
    q = F.trim(F.col("quantity"))
    prepared = rows.withColumn("quantity", q)
    checks = {
        "quantity": q.rlike(r"^-?\d+$"),
        "order_date": F.col("order_date").rlike(ISO_DATE_PATTERN),
    }
    return enforce_schema(prepared, ORDER_SCHEMA, checks)


def check_headers(lines: DataFrame) -> None:
    bad = files_missing_columns(lines, [f.name for f in ORDER_SCHEMA.fields]).limit(5).collect()
    if bad:
        raise ValueError(f"order files lack required columns: {[(r[0], list(r[1])) for r in bad]}")


def typed_order_rows(lines: DataFrame, *keep: str) -> DataFrame:
    """All data lines typed, with line_no, unit_price as text and the ``keep`` columns of ``lines``."""
    return type_orders(parse_orders(lines, *keep).select(
        "source_file", "line_no", *keep, *[c for c in ORDER_COLUMNS if c not in ("note", "channel")]))


def enforce_order_schema(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Type every data line; valid rows go to the typed orders table, the others to a reject table with their raw line."""
    lines = order_feed(spark, folder)
    check_headers(lines)
    typed = typed_order_rows(lines, "line")
    root = Table(target or new_run_folder(spark, "enforce_order_schema"))
    out_cols = ["source_file", "order_id", "customer_id", "product_id", "quantity", "order_date", "rejected_columns"]
    all_rows = root.child("typed_all")
    write_overwrite(typed, all_rows)
    stored = scan_table(spark, all_rows)
    write_append(stored.where(F.size("rejected_columns") == 0).select(*out_cols[:-1]), root.child("orders_typed"))
    write_append(stored.where(F.size("rejected_columns") > 0).select(
        "source_file", "line_no", "line", "rejected_columns"), root.child("orders_rejected"))
    return stored.select(*out_cols)


def order_line_versions(lines: DataFrame) -> DataFrame:
    """Type-valid lines with order_id and product_id, ready to merge (one row per landed line)."""
    typed = typed_order_rows(lines)
    price = F.when(F.col("unit_price").rlike(NUMBER_PATTERN), F.trim(F.col("unit_price")).try_cast("double"))
    return typed.where((F.size("rejected_columns") == 0) & F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id", "customer_id", "quantity", "order_date", price.alias("unit_price"), "source_file", "line_no")


ORDER_LINE_SCHEMA = ("order_id string, product_id string, customer_id string, quantity int, order_date date, unit_price double, "
                     "source_file string, line_no int")
# Date folder of a landed order file.
LANDING_DATE = r"/(\d{4}-\d{2}-\d{2})/"
CURRENT_LINE_COLUMNS = ["order_id", "product_id", "customer_id", "quantity", "order_date", "unit_price", "source_file"]


def current_order_lines(lines: DataFrame) -> DataFrame:
    """One row per (order_id, product_id): the version from the greatest file, then line."""
    versions = order_line_versions(lines)
    latest = latest_per_key(versions, ["order_id", "product_id"], ["source_file", "line_no"],
                            ["customer_id", "quantity", "order_date", "unit_price", "source_file", "line_no"])
    return latest.select(*CURRENT_LINE_COLUMNS)


def upsert_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Merge landed order lines into the silver order-lines table and return it."""
    use_utc(spark)
    table = ChangeTable(spark, new_run_folder(spark, "order_lines"), ORDER_LINE_SCHEMA, ["order_id", "product_id"], ["source_file", "line_no"])
    table.merge(order_line_versions(order_feed(spark, folder)))
    return table.read().select(*CURRENT_LINE_COLUMNS)


def merge_by_landing_date(lines: DataFrame, table: ChangeTable) -> dict[int, date]:
    """Merge landed order files into ``table``, all files of a landing date as one batch; the date of each batch."""
    dated = lines.select("file_path", partition_date(F.col("file_path"), LANDING_DATE).alias("landing_date")).where("landing_date is not null")
    dates = [r[0] for r in dated.select("landing_date").distinct().orderBy("landing_date").collect()]
    versions = order_line_versions(lines).withColumn("landing_date", partition_date(F.col("source_file"), LANDING_DATE))
    parsed = new_run_folder(lines.sparkSession, "order_line_versions")
    versions.hint("rebalance", "landing_date").write.partitionBy("landing_date").parquet(parsed)
    typed = lines.sparkSession.read.schema(f"{ORDER_LINE_SCHEMA}, landing_date date").parquet(parsed)
    return {table.merge(typed.where(F.col("landing_date") == day)): day for day in dates}


def order_lines_daily_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the order feed one landing date at a time; the current order lines after every date."""
    use_utc(spark)
    table = ChangeTable(spark, target or new_run_folder(spark, "order_lines_by_date"), ORDER_LINE_SCHEMA, ["order_id", "product_id"], ["source_file", "line_no"])
    dates = merge_by_landing_date(order_feed(spark, folder), table)
    names = spark.createDataFrame(list(dates.items()), "batch int, landing_date date")
    return table.after_each_batch().join(F.broadcast(names), "batch").select("landing_date", *CURRENT_LINE_COLUMNS)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return current_order_lines(order_feed(spark, folder))


def line_revenue(zero_if_null: bool = False):
    rev = F.col("quantity") * F.col("unit_price")
    return F.coalesce(rev, F.lit(0.0)) if zero_if_null else rev


def daily_revenue(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
                 F.coalesce(F.sum(line_revenue()), F.lit(0.0)).alias("revenue")))


def daily_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: orders, lines, quantity and revenue per order date, written partitioned by date;
    a rerun replaces only the dates present."""
    use_utc(spark)
    table = Table(new_run_folder(spark, "daily_order_revenue")).child("gold")
    overwrite_partitions(daily_revenue(order_lines(spark, folder)), table, ["order_date"])
    return scan_table(spark, table).select("order_date", "orders", "lines", "quantity", "revenue")


def product_categories(products: DataFrame) -> DataFrame:
    """Category of each product's latest version."""
    return products.groupBy("product_id").agg(F.max_by("category", "version").alias("category"))


def top_products(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    totals = (lines.where(F.col("quantity").isNotNull()).groupBy("product_id")
              .agg(F.sum("quantity").cast("bigint").alias("quantity")))
    cats = product_categories(products)
    ranked = totals.join(cats, "product_id", "left")
    best = top_k_per_group(ranked, ["category"], [F.col("quantity").desc(), F.col("product_id").asc()], k, salt_by="product_id")
    return best.select("category", "rank", "product_id", "quantity")


def top_products_by_quantity(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top ``k`` products by ordered quantity within each product category (a top-k report)."""
    use_utc(spark)
    return top_products(order_lines(spark, folder), read_input(spark, folder, "products"), k)


def customer_summary(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.coalesce(F.sum(line_revenue()), F.lit(0.0)).alias("revenue"),
                 F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return customer_summary(order_lines(spark, folder))


def customer_daily(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_id", "order_date").agg(F.sum(line_revenue(True)).alias("daily_revenue")))


def customer_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per customer with the running total to date.

    The window runs over the per-day aggregate (at most one row per customer and day),
    not over raw lines, so even the largest customer's partition stays small.
    """
    use_utc(spark)
    daily = customer_daily(order_lines(spark, folder))
    w = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("customer_id", "order_date", "daily_revenue", F.sum("daily_revenue").over(w).alias("running_revenue"))


def weekly_top(lines: DataFrame, k: int = 3) -> DataFrame:
    weekly = (lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .groupBy(week_start(F.col("order_date")).alias("week_start"), "customer_id")
              .agg(F.sum(line_revenue(True)).alias("revenue")))
    best = top_k_per_group(weekly, ["week_start"], [F.col("revenue").desc(), F.col("customer_id").asc()], k, salt_by="customer_id")
    return best.select("week_start", "rank", "customer_id", "revenue")


def weekly_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-revenue customers of each ISO week (a top-k report)."""
    use_utc(spark)
    return weekly_top(order_lines(spark, folder))


def load_typed_orders_table(spark: SparkSession, folder: str, name: str = "sales_data.orders") -> DataFrame:
    """Create the typed orders catalog table (and its schema) if missing, load the type-valid
    order rows into it, replacing its contents, and read it back through the catalog."""
    use_utc(spark)
    lines = order_feed(spark, folder)
    check_headers(lines)
    create_typed_table(spark, name, ORDER_SCHEMA, "parquet", location=new_run_folder(spark, "catalog_orders") + "/orders")
    valid = typed_order_rows(lines).where(F.size("rejected_columns") == 0).select(*[f.name for f in ORDER_SCHEMA.fields])
    valid.write.insertInto(name, overwrite=True)
    return spark.table(name)
