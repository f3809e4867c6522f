"""A training set for predicting which accounts order in the coming week.

Every Monday on which past orders and a whole following week are known is a cutoff.  The features of
an account at a cutoff use only files that had landed and account changes that had been made by then,
so a model trained on them meets the same knowledge when it is applied.  Only the label looks ahead.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import latest_by_step
from strata.plans.accounts import account_changes, history_scd2
from strata.plans.orders import LANDING_DATE, line_revenue, order_feed, order_line_versions
from strata.session import new_run_folder, use_utc
from strata.sources.landed import partition_date
from strata.tables import Table, write_overwrite

TRAINING_SET = ("account_id string, segment string, country string, credit_limit double, orders bigint, revenue double, "
                "last_order_date date, ordered_next_week boolean, cutoff date")
COLUMNS = ["cutoff", "account_id", "segment", "country", "credit_limit", "orders", "revenue", "last_order_date", "ordered_next_week"]


def training_cutoffs(files: DataFrame) -> list[date]:
    """Mondays with a landing date before them and one at least six days after them."""
    landed = partition_date(F.col("file_path"), LANDING_DATE)
    first, last = files.agg(F.min(landed), F.max(landed)).first()
    if first is None:
        return []
    monday = first + timedelta(days=7 - first.weekday())
    return [monday + timedelta(days=d) for d in range(0, (last - monday).days - 5, 7)]


def accounts_at(changes: DataFrame, cutoffs: list[date]) -> DataFrame:
    """The accounts that existed at each cutoff, with their attributes as recorded then."""
    known = F.filter(F.array(*map(F.lit, cutoffs)), lambda c: (F.col("valid_from") <= c.cast("timestamp"))
                     & F.coalesce(F.col("valid_to") > c.cast("timestamp"), F.lit(True)))
    return history_scd2(changes).select(F.explode(known).alias("cutoff"), "account_id", "segment", "country", "credit_limit")


def order_features(files: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Per cutoff and customer: orders, revenue and last order date known by then, and whether an order followed within a week."""
    weeks = len(cutoffs)

    def week(day):  # whole weeks since the first cutoff
        return F.floor(F.date_diff(day, F.lit(cutoffs[0])) / 7).cast("int")

    # A file is known from the first cutoff after it landed; the step after the last cutoff knows all files.
    known_from = F.least(F.greatest(week(partition_date(F.col("source_file"), LANDING_DATE)) + 1, F.lit(0)), F.lit(weeks))
    versions = order_line_versions(files).withColumn("_step", F.coalesce(known_from, F.lit(weeks)))
    lines = latest_by_step(versions, ["order_id", "product_id"], ["source_file", "line_no", "customer_id", "quantity", "order_date", "unit_price"],
                           "_step", weeks).select("order_id", "_row.*", "_step", "_until").where("customer_id is not null")
    # What a line says at each cutoff: known by then, or ordered in the week that follows.
    known = F.when(F.col("_step") < weeks, F.sequence("_step", F.least("_until", F.lit(weeks - 1))))
    follows = F.when((F.col("_until") >= weeks) & F.col("_week").between(0, weeks - 1), F.array("_week"))
    said = F.concat(F.transform(F.coalesce(known, F.array().cast("array<int>")), lambda i: F.struct(i.alias("at"), F.lit(False).alias("follows"))),
                    F.transform(F.coalesce(follows, F.array().cast("array<int>")), lambda i: F.struct(i.alias("at"), F.lit(True).alias("follows"))))
    # Lines are dealt by order once; repeating them per cutoff and counting each order once then needs no shuffle.
    rows = lines.repartition("customer_id", "order_id").withColumn("_week", week(F.col("order_date"))).select(
        "customer_id", "order_id", "order_date", line_revenue(True).alias("revenue"), F.explode(said).alias("_s")).select("*", "_s.*")
    past = ~F.col("follows")
    orders = rows.groupBy("customer_id", "order_id", "at").agg(
        F.bool_or(past).cast("int").alias("known"), F.sum(F.when(past, F.col("revenue"))).alias("revenue"),
        F.max(F.when(past, F.col("order_date"))).alias("last_order_date"), F.bool_or("follows").alias("follows"))
    return orders.groupBy("customer_id", F.date_add(F.lit(cutoffs[0]), F.col("at") * 7).alias("cutoff")).agg(
        F.sum("known").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.max("last_order_date").alias("last_order_date"), F.bool_or("follows").alias("ordered_next_week"))


def training_set(files: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per cutoff and account that existed then."""
    cutoffs = training_cutoffs(files)
    if not cutoffs:
        return files.sparkSession.createDataFrame([], TRAINING_SET)
    ordered = order_features(files, cutoffs).withColumnRenamed("customer_id", "account_id")
    rows = accounts_at(changes, cutoffs).join(ordered, ["cutoff", "account_id"], "left")
    return rows.fillna(0, ["orders", "revenue"]).fillna(False, ["ordered_next_week"])


def read_training_set(spark: SparkSession, table: Table) -> DataFrame:
    """The stored training set; a filter on ``cutoff`` reads only that cutoff's files."""
    return spark.read.schema(TRAINING_SET).format(table.format).load(table.path).select(*COLUMNS)


def reorder_training_set(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the training set and store it by cutoff, replacing what was there."""
    use_utc(spark)
    table = Table(target or new_run_folder(spark, "reorder_training_set") + "/rows")
    rows = training_set(order_feed(spark, folder), account_changes(spark, folder))
    write_overwrite(rows.hint("rebalance", "cutoff"), table, ["cutoff"])
    return read_training_set(spark, table)


# Features and label of one cutoff, from the accounts of that moment (``accounts``), the current lines of
# the files landed before it (``known_lines``) and those of all files (``all_lines``).
ONE_CUTOFF_SQL = """
SELECT CAST($cutoff AS DATE) AS cutoff, account_id, segment, country, credit_limit,
       (SELECT count(DISTINCT order_id) FROM known_lines l WHERE l.customer_id = a.account_id) AS orders,
       (SELECT coalesce(sum(quantity * unit_price), 0) FROM known_lines l WHERE l.customer_id = a.account_id) AS revenue,
       (SELECT max(order_date) FROM known_lines l WHERE l.customer_id = a.account_id) AS last_order_date,
       EXISTS (SELECT 1 FROM all_lines l WHERE l.customer_id = a.account_id
               AND l.order_date BETWEEN CAST($cutoff AS DATE) AND CAST($cutoff AS DATE) + 6) AS ordered_next_week
FROM accounts a
"""
