"""Erasing what silver tables hold about accounts that were deleted at the source.

The tables are kept in batches.  Only the batches that hold rows to erase are written again,
without them; the new batch takes their place in one step, and then their files go.  Whatever
fails on the way, each row that should stay is in the old batch or in the new one.

Files of batches that earlier runs wrote are not removed by this library: ``erase`` returns their
folders, which nothing reads any more, for the storage's owner to remove.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.batches import BatchTable
from strata.operators.merge import latest_per_key
from strata.plans.accounts import account_changes, history_scd2
from strata.plans.orders import current_order_lines, order_feed
from strata.plans.payments import api_pages, flatten_pages
from strata.session import new_run_folder, use_utc
from strata.tables import materialize


def deleted_accounts(changes: DataFrame) -> DataFrame:
    """(account_id) of the accounts whose last change is a delete."""
    return latest_per_key(changes, ["account_id"], ["updated_at", "change_id"], ["op"]).where("op = 'd'").select("account_id")


def same_account(name: Column) -> Column:
    """An account id as people write it: padded or in lower case, it still names the account."""
    return F.upper(F.trim(name))


@dataclass
class Holding:
    """A table with rows about accounts; ``names`` turns its id column, and the deleted ids, into what is compared."""

    table: BatchTable
    column: str
    names: Callable[[Column], Column] = same_account


def erase(holding: Holding, deleted: DataFrame, report: str) -> tuple[DataFrame, list[str]]:
    """Erase the rows of ``deleted`` accounts; (account_id, rows) as stored in ``report``, and folders left to remove."""
    table, spark = holding.table, deleted.sparkSession
    live = table.live_batches()
    ids = deleted.select("account_id", holding.names(F.col("account_id")).alias("_name"))
    if not live:
        return spark.createDataFrame([], "account_id string, rows bigint"), []
    stored = spark.read.format(table.format).option("basePath", f"{table.path}/data").load([table.folder(b) for b in live])
    named = stored.withColumn("_name", holding.names(F.col(holding.column)))
    found = materialize(named.select("_name", "batch").join(ids, "_name").groupBy("account_id", "batch").agg(F.count(F.lit(1)).alias("rows")), report)
    touched = [int(r[0]) for r in found.select("batch").distinct().collect()]
    if touched:
        kept = named.where(F.col("batch").isin(touched)).join(ids.select("_name").distinct(), "_name", "left_anti")
        table.append(kept.drop("_name", "batch"), supersedes=touched)
    return found.groupBy("account_id").agg(F.sum("rows").alias("rows")), table.remove_superseded()


def erase_from_all(spark: SparkSession, holdings: dict[str, Holding], deleted: DataFrame) -> DataFrame:
    """One row per deleted account: its id and the number of rows erased from each table."""
    reports = new_run_folder(spark, "erasure_reports")
    out = deleted = materialize(deleted, f"{reports}/deleted")
    for name, holding in holdings.items():
        rows, _ = erase(holding, deleted, f"{reports}/{name}")
        out = out.join(rows.withColumnRenamed("rows", name), "account_id", "left")
    return out.fillna(0, list(holdings))


def account_holdings(spark: SparkSession, folder: str, path: str) -> dict[str, Holding]:
    """Store account history, current order lines and API payments under ``path``."""
    contents = {
        "history_rows": (history_scd2(account_changes(spark, folder)), "account_id", lambda name: name),
        "order_lines": (current_order_lines(order_feed(spark, folder)), "customer_id", same_account),
        "payments": (flatten_pages(api_pages(spark, folder)), "account_id", same_account)}
    holdings = {}
    for name, (rows, column, names) in contents.items():
        holdings[name] = Holding(BatchTable(spark, f"{path}/{name}"), column, names)
        holdings[name].table.append(rows)
    return holdings


def erase_deleted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Erase all stored rows about accounts deleted at the source; how many, per account and table."""
    use_utc(spark)
    holdings = account_holdings(spark, folder, new_run_folder(spark, "account_tables"))
    return erase_from_all(spark, holdings, deleted_accounts(account_changes(spark, folder)))


# Deleted accounts with their rows in the account history, the current order lines and the API payments.
ERASURE_SQL = """
WITH gone AS (SELECT account_id FROM account_cdc GROUP BY 1 HAVING arg_max(op, (updated_at, change_id)) = 'd')
SELECT account_id,
       (SELECT count(*) FROM history h WHERE h.account_id = gone.account_id) AS history_rows,
       (SELECT count(*) FROM order_lines l WHERE upper(trim(l.customer_id)) = upper(trim(gone.account_id))) AS order_lines,
       (SELECT count(*) FROM payments p WHERE upper(trim(p.account_id)) = upper(trim(gone.account_id))) AS payments
FROM gone
"""
