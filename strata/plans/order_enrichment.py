"""Order lines joined with accounts, product prices and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.accounts import account_changes, clean_accounts, current_accounts
from strata.plans.orders import line_revenue, order_lines
from strata.plans.payments import api_pages, flatten_pages, net_settled_eur
from strata.session import use_utc
from strata.sources.inputs import read_input

ENRICHED_COLUMNS = ["order_id", "product_id", "customer_id", "quantity", "order_date", "unit_price", "segment", "country"]


def enrich_with_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join on customer_id = account_id (exact text); unknown customers keep null attributes.

    Accounts are one row per key, so the join never multiplies lines.
    """
    dim = accounts.select(F.col("account_id").alias("customer_id"), "segment", "country")
    return lines.join(dim, "customer_id", "left").select(*ENRICHED_COLUMNS)


def enriched_lines(spark: SparkSession, folder: str) -> DataFrame:
    accounts = clean_accounts(current_accounts(account_changes(spark, folder)))
    return enrich_with_accounts(order_lines(spark, folder), accounts)


def enrich_orders_with_accounts(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return enriched_lines(spark, folder)


def price_as_of(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price each line at the product version valid at 00:00 UTC of its order date.

    Each version ends where the product's next one begins, so a line meets at most one.
    """
    dated = lines.where(F.col("order_date").isNotNull()).select(
        "order_id", "product_id", "order_date", "quantity", F.col("order_date").cast("timestamp").alias("_at"))
    in_order = Window.partitionBy("product_id").orderBy("valid_from", "version")
    vers = products.dropDuplicates(["product_id", "version"]).select(
        F.col("product_id").alias("_pid"), "version", "list_price", "valid_from", F.lead("valid_from").over(in_order).alias("_until"))
    valid = (vers["valid_from"] <= dated["_at"]) & (vers["_until"].isNull() | (vers["_until"] > dated["_at"]))
    found = dated.join(vers, (dated["product_id"] == vers["_pid"]) & valid, "left")
    return found.select("order_id", "product_id", "order_date", "quantity", "version", "list_price",
                       (F.col("quantity") * F.col("list_price")).alias("line_value"))


def price_order_lines_as_of(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return price_as_of(order_lines(spark, folder), read_input(spark, folder, "products"))


def reference_check(lines: DataFrame, changes: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose customer never existed in the account log, or whose product is unknown."""
    known_c = changes.select(F.col("account_id").alias("customer_id")).distinct().withColumn("_c", F.lit(True))
    known_p = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    j = lines.join(known_c, "customer_id", "left").join(known_p, "product_id", "left")
    out = j.select("order_id", "product_id", "customer_id",
                   (F.col("customer_id").isNull() | F.col("_c").isNull()).alias("missing_customer"),
                   F.col("_p").isNull().alias("missing_product"))
    return out.where(F.col("missing_customer") | F.col("missing_product"))


def order_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return reference_check(order_lines(spark, folder), account_changes(spark, folder), read_input(spark, folder, "products"))


def revenue_rollup(enriched: DataFrame) -> DataFrame:
    """Revenue and distinct orders by (country, segment) with per-country subtotals and a grand total."""
    agg = enriched.rollup("country", "segment").agg(
        F.grouping_id().alias("_g"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum(line_revenue()), F.lit(0.0)).alias("revenue"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return agg.select(level.alias("level"), "country", "segment", "orders", "revenue")


def revenue_rollup_country_segment(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return revenue_rollup(enriched_lines(spark, folder))


def reconcile(lines: DataFrame, flat_payments: DataFrame) -> DataFrame:
    """Order value per customer against net settled EUR payments per account."""
    ordered = (lines.where(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("account_id"))
               .agg(F.coalesce(F.sum(line_revenue()), F.lit(0.0)).alias("ordered")))
    paid = net_settled_eur(flat_payments)
    j = ordered.join(paid, "account_id", "full_outer")
    o = F.coalesce(F.col("ordered"), F.lit(0.0))
    p = F.coalesce(F.col("paid"), F.lit(0).cast("decimal(22,2)"))
    return j.select("account_id", o.alias("ordered"), p.alias("paid"), (o - p.cast("double")).alias("difference"))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return reconcile(order_lines(spark, folder), flatten_pages(api_pages(spark, folder)))
