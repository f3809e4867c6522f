"""Paged REST API responses landed as rows: flattening, pagination checks, payment gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.jsontext import field_kinds
from strata.functions.timefmt import iso_instant
from strata.operators.merge import latest_per_key
from strata.session import new_run_folder, use_utc
from strata.sources.inputs import read_input
from strata.tables import Table, scan_table, write_overwrite

PAGE_SCHEMA = ("struct<page:int, next_page:int, data:array<struct<id:string, account_id:string, amount:string, "
               "currency:string, status:string, created_at:string>>>")

PAYMENTS_ENDPOINT = "/v2/payments"
REFUNDS_ENDPOINT = "/v2/refunds"


def api_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "api_pages")


RECORD_COLUMNS = ["endpoint", "id", "account_id", "amount", "currency", "status", "created_at", "query", "page"]


def page_records(pages: DataFrame) -> DataFrame:
    """Every record of the ``data`` array of successful responses, refetched ones as often as they came."""
    ok = pages.where((F.col("status") == 200) & F.col("body").isNotNull())
    recs = ok.select("endpoint", "query", "page", "fetched_at", "request_id",
                     F.explode(F.from_json("body", PAGE_SCHEMA)["data"]).alias("r"))
    return recs.select(
        "endpoint", F.col("r.id").alias("id"), F.col("r.account_id").alias("account_id"),
        F.col("r.amount").try_cast("decimal(12,2)").alias("amount"), F.col("r.currency").alias("currency"),
        F.col("r.status").alias("status"), iso_instant(F.col("r.created_at")).alias("created_at"),
        "query", "page", "fetched_at", "request_id")


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per record; one refetched in several responses of an endpoint is kept once, from the latest fetch."""
    return latest_per_key(page_records(pages), ["endpoint", "id"], ["fetched_at", "request_id"], RECORD_COLUMNS[2:]).select(*RECORD_COLUMNS)


def flatten_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened payments and refunds, written as the bronze payments table and read back."""
    use_utc(spark)
    table = Table(new_run_folder(spark, "api_payments")).child("payments_bronze")
    write_overwrite(flatten_pages(api_pages(spark, folder)), table)
    return scan_table(spark, table)


def pagination_gaps(pages: DataFrame) -> DataFrame:
    """Per listing (endpoint, query): requests, failures, pages fetched fine, last page, completeness."""
    ok = F.col("status") == 200
    kinds = field_kinds(F.col("body"))  # null for a body that cannot be read
    next_null = kinds.isNotNull() & (F.coalesce(F.element_at(kinds, "next_page"), F.lit("null")) == "null")
    per_page = pages.groupBy("endpoint", "query", "page").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~ok).alias("failed"),
        F.max(ok).alias("ok"), F.max(ok & next_null).alias("ends"))
    return per_page.groupBy("endpoint", "query").agg(
        F.sum("requests").alias("requests"), F.sum("failed").alias("failed_requests"),
        F.count_if("ok").alias("pages_ok"), F.max("page").cast("int").alias("last_page"),
        F.count_if(F.col("ok") & (F.col("page") >= 1)).alias("_ok_in_range"),
        F.max_by("ends", "page").alias("_ends"),
    ).select("endpoint", "query", "requests", "failed_requests", "pages_ok", "last_page",
             ((F.col("_ok_in_range") == F.col("last_page")) & F.coalesce(F.col("_ends"), F.lit(False))).alias("complete"))


def api_pagination_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return pagination_gaps(api_pages(spark, folder))


def daily_payments(flat: DataFrame) -> DataFrame:
    return (flat.groupBy(F.to_date("created_at").alias("day"), "endpoint", "status", "currency")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("amount").cast("decimal(22,2)").alias("amount")))


def payment_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return daily_payments(flatten_pages(api_pages(spark, folder)))


def net_settled_eur(flat: DataFrame) -> DataFrame:
    """Settled EUR payments minus refunds per account."""
    signed = F.when(F.col("endpoint") == REFUNDS_ENDPOINT, -F.col("amount")).otherwise(F.col("amount"))
    return (flat.where((F.col("status") == "settled") & (F.col("currency") == "EUR") & F.col("account_id").isNotNull()
                       & F.col("endpoint").isin(PAYMENTS_ENDPOINT, REFUNDS_ENDPOINT))
            .groupBy("account_id").agg(F.sum(signed).cast("decimal(22,2)").alias("paid")))


# Records of successful pages, one per (endpoint, id) from the latest fetch (shared by the SQL below).
_FLAT_CTE = """
WITH rec AS (
  SELECT endpoint, query, page, fetched_at, request_id, unnest(from_json(body, '{"data": [{"id": "VARCHAR", "account_id": "VARCHAR",
         "amount": "VARCHAR", "currency": "VARCHAR", "status": "VARCHAR", "created_at": "VARCHAR"}]}').data) AS r
  FROM api_pages WHERE status = 200 AND body IS NOT NULL),
flat AS (
  SELECT endpoint, r.id AS id, arg_max(r.account_id, (fetched_at, request_id)) AS account_id,
         arg_max(TRY_CAST(r.amount AS DECIMAL(12,2)), (fetched_at, request_id)) AS amount,
         arg_max(r.currency, (fetched_at, request_id)) AS currency, arg_max(r.status, (fetched_at, request_id)) AS status,
         arg_max(TRY_CAST(r.created_at AS TIMESTAMPTZ), (fetched_at, request_id)) AS created_at,
         arg_max(query, (fetched_at, request_id)) AS query, arg_max(page, (fetched_at, request_id)) AS page
  FROM rec GROUP BY 1, 2)
"""

# Flattened payments and refunds.
FLATTENED_PAYMENTS_SQL = _FLAT_CTE + "SELECT * FROM flat"

# Records and exact amounts per (day, endpoint, status, currency).
PAYMENT_DAILY_SQL = _FLAT_CTE + """
SELECT CAST(created_at AS DATE) AS day, endpoint, status, currency, count(*) AS records, sum(amount) AS amount
FROM flat GROUP BY 1, 2, 3, 4
"""

# Completeness of each (endpoint, query) listing.
PAGINATION_SQL = """
WITH p AS (SELECT endpoint, query, page, status,
                  status = 200 AND body IS NOT NULL AND json_extract_string(body, '$.next_page') IS NULL AS ends FROM api_pages),
l AS (SELECT endpoint, query, count(*) AS requests, count(*) FILTER (WHERE status <> 200) AS failed_requests,
             count(DISTINCT page) FILTER (WHERE status = 200) AS pages_ok, max(page) AS last_page,
             count(DISTINCT page) FILTER (WHERE status = 200 AND page >= 1) AS ok_range FROM p GROUP BY 1, 2)
SELECT endpoint, query, requests, failed_requests, pages_ok, last_page,
       ok_range = last_page AND EXISTS (SELECT 1 FROM p WHERE p.endpoint = l.endpoint AND p.query = l.query
                                        AND p.page = l.last_page AND p.ends) AS complete
FROM l
"""
